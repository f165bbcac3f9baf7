"""Bitset-based traversal of the top levels of a tree ensemble.

Row sets are stored as bitsets. Each distinct split condition is evaluated once for all rows. Each node then splits
its rows with two bitwise operations, which is much cheaper than traversing the tree row by row.
"""

import numpy as np

# The number of bitsets doubles with each level, and a branch index must fit in one byte.
MAX_LEVELS = 6

_TREES_PER_GROUP = 64


def compute_branch_indices(
    features: np.ndarray, split_features: list[np.ndarray], thresholds: list[np.ndarray]
) -> np.ndarray:
    """Return the left-to-right branch index for each tree and row. Values below the threshold go left.

    ``features`` has shape (feature, row). ``split_features`` and ``thresholds`` hold one array per level of the
    complete trees, each with shape (tree, split).
    """
    branch_indices = np.zeros((len(split_features[0]), features.shape[1]), np.uint8)
    for start in range(0, len(branch_indices), _TREES_PER_GROUP):
        group = slice(start, start + _TREES_PER_GROUP)
        bitsets, bitset_indices = _evaluate_splits(
            features,
            *(
                np.hstack([array[group] for array in arrays])
                for arrays in (split_features, thresholds)
            )
        )
        branches = branch_indices[group]
        node_masks = np.uint8(255)
        for level in range(len(split_features)):
            left = (
                node_masks
                & bitsets[bitset_indices[:, 2**level - 1 : 2 ** (level + 1) - 1]]
            )
            right = node_masks ^ left
            branches += branches
            branches += np.unpackbits(
                np.bitwise_or.reduce(right, axis=1), axis=1, count=features.shape[1]
            )
            if level + 1 < len(split_features):
                node_masks = np.stack([left, right], axis=2).reshape(
                    len(branches), -1, bitsets.shape[1]
                )
    return branch_indices


def _evaluate_splits(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitset of the rows that go left for each distinct condition, and each split's bitset index."""
    bitsets = []
    bitset_indices = np.empty(split_features.shape, np.intp)
    for feature in np.unique(split_features):
        split_mask = split_features == feature
        unique_thresholds, inverse = np.unique(
            thresholds[split_mask], return_inverse=True
        )
        bitset_indices[split_mask] = sum(map(len, bitsets)) + inverse
        bitsets.append(
            np.packbits(features[feature] < unique_thresholds[:, None], axis=1)
        )
    return np.vstack(bitsets), bitset_indices
