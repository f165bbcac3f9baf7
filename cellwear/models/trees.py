"""Persistence and inference for an additive ensemble of regression trees."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from cellwear.functions.arrays import to_matrix
from cellwear.functions.branches import MAX_LEVELS, compute_branch_indices
from cellwear.functions.expressions import aliased_columns, vector
from cellwear.runtime import collect_bounded
from cellwear.schemas import TREE_NODES
from cellwear.sources import storage
from cellwear.sources.tables import read_table, write_table

# The model is serialized to every task, so a size limit is enforced on load.
MAX_NODES = 1_000_000
LEAF = "leaf"

# Nodes are stored contiguously by tree. ``left`` and ``right`` index the same array, and a leaf points to itself.
NODE = np.dtype(
    [
        ("tree", np.int64),
        ("input", np.int64),
        ("threshold", np.float64),
        ("left", np.int64),
        ("right", np.int64),
        ("missing_left", np.bool_),
        ("value", np.float64),
        ("cover", np.int64),
    ]
)
_TRAVERSALS_PER_BLOCK = 32_768
# The upper tree levels are traversed in chunks of about this many rows, or fewer for very large ensembles.
_ROWS_PER_CHUNK = 16_384
_MAX_BLOCKS_PER_CHUNK = 512


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble that predicts the sum of leaf values. A row goes left if its feature is below the threshold."""

    version: str
    inputs: tuple[str, ...]
    nodes: np.ndarray

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, inputs: list[str] | None = None
    ) -> "TreeModel":
        """Build a model from a ``schemas.TREE_NODES`` table. ``inputs`` defaults to the features used in splits."""
        nodes_pdf = collect_bounded(nodes_df, MAX_NODES, "the tree model").to_pandas()
        if nodes_pdf.model_version.nunique() != 1:
            raise ValueError(
                f"expected one tree model, found {nodes_pdf.model_version.nunique()}"
            )
        return cls.from_frame(nodes_pdf, nodes_pdf.model_version[0], inputs)

    @classmethod
    def from_frame(
        cls, pdf: pd.DataFrame, version: str, inputs: Sequence[str] | None = None
    ) -> "TreeModel":
        """Like ``from_table``, for a pandas DataFrame of nodes. The lowest ``node_no`` of a tree is its root."""
        pdf = pdf.sort_values(["tree_no", "node_no"], ignore_index=True)
        is_leaf = pdf.left_no == -1
        inputs = inputs or sorted(set(pdf.feature[~is_leaf]))
        node_index = pd.MultiIndex.from_frame(pdf[["tree_no", "node_no"]])
        left, right = (
            np.where(
                is_leaf,
                pdf.index,
                node_index.get_indexer(
                    pd.MultiIndex.from_frame(pdf[["tree_no", child]])
                ),
            )
            for child in ("left_no", "right_no")
        )
        feature_indices = np.where(
            is_leaf, 0, pd.Index(inputs).get_indexer(pdf.feature)
        )
        if min(left.min(), right.min(), feature_indices.min()) < 0:
            raise ValueError(
                "the tree model refers to a node or an input that it does not have"
            )
        columns = [
            pdf.tree_no,
            feature_indices,
            pdf.threshold,
            left,
            right,
            pdf.missing_left,
            pdf.leaf_value,
            pdf.cover,
        ]
        return cls(
            version,
            tuple(inputs),
            np.asarray(np.rec.fromarrays(columns, dtype=NODE), NODE),
        )

    @classmethod
    def constant(cls, version: str, inputs: Sequence[str], value: float) -> "TreeModel":
        """Build a constant model whose only tree, number 0, is a single leaf with ``value``."""
        nodes = np.zeros(1, NODE)
        nodes["value"] = value
        return cls(version, tuple(inputs), nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load from a directory written by ``save``, or from a standalone node table."""
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"no tree model at {path}")
        metadata = storage.read_json(spark, f"{path}/model.json") or {}
        nodes_df = read_table(spark, f"{path}/nodes" if metadata else path, TREE_NODES)
        return cls.from_table(nodes_df, metadata.get("inputs"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as a table, followed by the model metadata."""
        write_table(self.to_table(spark).coalesce(1), f"{path}/nodes")
        storage.write_json(
            spark,
            f"{path}/model.json",
            {"kind": "trees", "version": self.version, "inputs": self.inputs},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a ``schemas.TREE_NODES`` table."""
        nodes, is_leaf = self.nodes, self.is_leaf
        root_indices = np.searchsorted(nodes["tree"], nodes["tree"])
        columns = {
            "model_version": [self.version] * len(nodes),
            "tree_no": nodes["tree"],
            "node_no": np.arange(len(nodes)) - root_indices,
            "feature": np.array([*self.inputs, LEAF])[
                np.where(is_leaf, -1, nodes["input"])
            ],
            "threshold": nodes["threshold"],
            "left_no": np.where(is_leaf, -1, nodes["left"] - root_indices),
            "right_no": np.where(is_leaf, -1, nodes["right"] - root_indices),
            "missing_left": nodes["missing_left"],
            "leaf_value": nodes["value"],
            "cover": nodes["cover"],
        }
        table = pa.table(
            {name: np.ascontiguousarray(values) for name, values in columns.items()}
        )
        return spark.createDataFrame(table, TREE_NODES)

    @property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.flatnonzero(np.diff(self.nodes["tree"], prepend=-1))

    @property
    def is_leaf(self) -> np.ndarray:
        """A boolean mask of the leaf nodes."""
        return self.nodes["left"] == np.arange(len(self.nodes))

    @property
    def last_tree(self) -> int:
        """The number of the last tree."""
        return int(self.nodes["tree"][-1])

    def followed_by(self, other: "TreeModel") -> "TreeModel":
        """Return a copy with ``other``'s trees appended. They must use the same inputs and be numbered from 1."""
        new_nodes = other.nodes.copy()
        new_nodes["tree"] += self.last_tree
        new_nodes["left"] += len(self.nodes)
        new_nodes["right"] += len(self.nodes)
        return replace(self, nodes=np.concatenate([self.nodes, new_nodes]))

    def up_to(self, tree_no: int) -> "TreeModel":
        """Return a copy truncated after tree ``tree_no``."""
        return replace(self, nodes=self.nodes[self.nodes["tree"] <= tree_no])

    def with_ties_left(self) -> "TreeModel":
        """Return a copy in which values equal to a current split threshold also go left."""
        nodes = self.nodes.copy()
        nodes["threshold"] = np.where(
            self.is_leaf, 0, np.nextafter(nodes["threshold"], np.inf)
        )
        return replace(self, nodes=nodes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rul``. Only the input columns are transferred from the JVM to Python."""
        return df.withColumn("predicted_rul", self.estimate(expr(vector(self.inputs))))

    def estimate(self, input_vector: Column) -> Column:
        """Return the prediction for an array column of input features."""

        @arrow_udf("double")
        def tree_estimate(inputs: pa.Array) -> pa.Array:
            leaf_values = self.nodes["value"].copy()
            predictions = np.empty(len(inputs))
            for block, leaves in self._leaves(inputs):
                predictions[block] = leaf_values.take(leaves).sum(axis=1)
            return pa.array(predictions)

        return tree_estimate(input_vector)

    def staged_errors(self, df: DataFrame) -> DataFrame:
        """Compute the RMSE against ``rul`` at each boosting stage (``tree_no``) in a single pass."""

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            leaf_values = self.nodes["value"].copy()
            tree_ids = self.nodes["tree"][self.roots]
            sse, n_rows = np.zeros(len(tree_ids)), 0
            for batch in batches:
                labels = batch["rul"].to_numpy()
                for block, leaves in self._leaves(batch["inputs"]):
                    sse += np.square(
                        leaf_values.take(leaves).cumsum(axis=1) - labels[block, None]
                    ).sum(axis=0)
                n_rows += len(batch)
            if n_rows:
                constant_columns = {
                    "model_version": [self.version] * len(tree_ids),
                    "n_rows": [n_rows] * len(tree_ids),
                }
                yield pa.record_batch(
                    constant_columns | {"tree_no": tree_ids, "squares": sse}
                )

        return (
            df.where("rul IS NOT NULL")
            .select("rul", *aliased_columns(inputs=vector(self.inputs)))
            .mapInArrow(
                sum_squared_errors,
                "model_version string, n_rows bigint, tree_no bigint, squares double",
            )
            .groupBy("model_version", "tree_no")
            .agg(*aliased_columns(rmse="sqrt(sum(squares) / sum(n_rows))"))
        )

    def with_cover(self, df: DataFrame) -> "TreeModel":
        """Return a copy with ``cover`` set to the number of rows in ``df`` that reach each node."""

        def count_rows_per_leaf(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(self.nodes), np.int64)
            for batch in batches:
                for _, leaves in self._leaves(batch["inputs"]):
                    counts += np.bincount(leaves.ravel(), minlength=len(counts))
            yield pa.record_batch(
                {"leaf": np.flatnonzero(counts), "cover": counts[counts > 0]}
            )

        partial_counts = df.select(
            *aliased_columns(inputs=vector(self.inputs))
        ).mapInArrow(count_rows_per_leaf, "leaf bigint, cover bigint")
        totals = (
            partial_counts.groupBy("leaf")
            .agg(*aliased_columns(cover="sum(cover)"))
            .toArrow()
        )
        cover = np.zeros(len(self.nodes), np.int64)
        cover[totals["leaf"].to_numpy()] = totals["cover"].to_numpy()
        for level in reversed(list(self._split_levels())):
            cover[level] = (
                cover[self.nodes["left"][level]] + cover[self.nodes["right"][level]]
            )
        nodes = self.nodes.copy()
        nodes["cover"] = cover
        return replace(self, nodes=nodes)

    def _split_levels(self) -> Iterator[np.ndarray]:
        """Yield the split node indices of all trees, level by level from the roots."""
        level, is_leaf = self.roots, self.is_leaf
        while len(level := level[~is_leaf[level]]):
            yield level
            level = np.concatenate(
                [self.nodes["left"][level], self.nodes["right"][level]]
            )

    def _leaves(self, inputs: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's row slice and the index of the leaf that each row reaches in each tree."""
        matrix = to_matrix(inputs, len(self.inputs))
        # Duplicate each feature, filling NaN with +inf and -inf; ``missing_left`` selects the copy a split reads.
        is_missing = np.isnan(matrix)
        filled = np.hstack(
            [
                np.where(is_missing, np.inf, matrix),
                np.where(is_missing, -np.inf, matrix),
            ]
        )
        split_columns = (
            self.nodes["input"] + len(self.inputs) * self.nodes["missing_left"]
        )
        thresholds = self.nodes["threshold"].copy()
        children = np.column_stack([self.nodes["right"], self.nodes["left"]]).ravel()
        depth = len(list(self._split_levels()))
        *upper_levels, frontier = self._complete_levels(min(depth, MAX_LEVELS))
        splits = [split_columns[level] for level in upper_levels], [
            thresholds[level] for level in upper_levels
        ]
        tree_offsets = np.arange(0, frontier.size, frontier.shape[1])
        block_size = max(_TRAVERSALS_PER_BLOCK // len(frontier), 1)
        chunk_size = block_size * min(
            math.ceil(_ROWS_PER_CHUNK / block_size), _MAX_BLOCKS_PER_CHUNK
        )
        for chunk_start in range(0, len(filled), chunk_size):
            chunk = filled[chunk_start : chunk_start + chunk_size]
            branch_indices = (
                compute_branch_indices(chunk.T.copy(), *splits).T
                if upper_levels
                else np.zeros((len(chunk), len(frontier)), np.uint8)
            )
            for start in range(0, len(chunk), block_size):
                block = chunk[start : start + block_size]
                node = frontier.take(
                    tree_offsets + branch_indices[start : start + block_size].copy()
                )
                row_offsets = np.arange(len(block))[:, None] * block.shape[1]
                for _ in range(depth - len(upper_levels)):
                    node = children.take(
                        2 * node
                        + (
                            block.take(row_offsets + split_columns.take(node))
                            < thresholds.take(node)
                        )
                    )
                yield slice(chunk_start + start, chunk_start + start + block_size), node

    def _complete_levels(self, depth: int) -> list[np.ndarray]:
        """Return node indices per level down to ``depth``, shaped (tree, position). Leaves repeat as padding."""
        levels = [self.roots[:, None]]
        for _ in range(depth):
            children = [self.nodes[side][levels[-1]] for side in ("left", "right")]
            levels.append(np.stack(children, axis=-1).reshape(len(levels[0]), -1))
        return levels


def early_stopping_curve(model: TreeModel, df: DataFrame, patience: int) -> DataFrame:
    """Return the RMSE after each tree until ``patience`` consecutive trees fail to improve it, flagging the best."""
    window_spec = "PARTITION BY model_version ORDER BY tree_no"
    previous_best = f"min(rmse) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        model.staged_errors(df)
        .selectExpr("*", f"coalesce(rmse < {previous_best}, true) AS improves")
        .selectExpr(
            "*",
            f"tree_no - max(IF(improves, tree_no, NULL)) OVER ({window_spec}) AS waited",
        )
        .selectExpr(
            "*",
            f"min(IF(waited >= {patience}, tree_no, NULL)) OVER ({window_spec}) AS stop",
        )
        .where("stop IS NULL OR tree_no = stop")
        .selectExpr(
            "tree_no",
            "rmse",
            "tree_no = max(IF(improves, tree_no, NULL)) OVER (PARTITION BY model_version) AS is_best",
        )
    )
