"""Build a trie of conversation prefixes to find shared prefixes and measure the savings from prefix caching.

Each prefix is identified by a 128-bit digest of running sums over hashes of its turns and their positions, so no
text is shuffled. Conversations are sharded by id rather than content, so a common prefix does not cause skew.

1. Each shard indexes its distinct digests with a minimal perfect hash and counts each node's members (the
   conversations with that prefix) in flat arrays.
2. Each node's counts are summed across shards. The shard with the node's smallest member id *owns* the node.
3. Each shard propagates the contributions of the nodes it owns bottom-up through an array of parent slots. A shard
   holds all ancestors of its nodes and every node has one owner, so the partial sums add up to the subtree totals.

Very long conversations are split across several shards by depth range, or *band*.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellwear.functions.expressions import aliased_columns
from cellwear.llm.perfect_hash import ABSENT, PerfectHash
from cellwear.operators.ordered import OrderedGroups, with_rank
from cellwear.runtime import checkpoint, get_task_count

# A digest is built from four running sums. They add up 32-bit hashes so that they cannot overflow.
_LANES = range(4)
_IDS_PER_CHUNK = 1 << 14
_DIGESTS_PER_BATCH = 1 << 14
_SHARD_KEYS = ("band", "shard")
_SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_NODE_COUNTS_SCHEMA = """band bigint, shard bigint, node binary, parent binary, depth bigint, words bigint,
              members bigint, endings bigint, smallest bigint"""
_SUBTREE_SUMS_SCHEMA = """node binary, conv_id bigint, depth bigint, n_convs bigint, parent_conv_id bigint, n_children bigint,
             n_leaves bigint, saved_tokens bigint"""


@dataclass(frozen=True)
class TrieSettings:
    """A shard holds about ``shard_prefixes`` prefixes, with at most ``band_depth`` from any one conversation.

    Neither setting affects the result.
    """

    shard_prefixes: int = 500_000
    band_depth: int = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix, and ``endings`` maps each ``conv_id`` to its terminal ``node``.

    Each node has a digest (``node``), a ``depth``, a member count (``n_convs``), its smallest member id
    (``conv_id``), that of its parent (``parent_conv_id``, null at the root) and ``n_children``. ``n_leaves`` and
    ``saved_tokens`` count the leaves and the words saved by caching in its subtree, including the node itself.
    """

    nodes: DataFrame
    endings: DataFrame

    def nodes_with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there.

        The hash must be computed sequentially, so the ids are concatenated in bounded chunks and streamed through it.
        """
        id_chunks = (
            self.endings.groupBy(
                "node", *aliased_columns(piece=f"conv_id DIV {_IDS_PER_CHUNK}")
            )
            .agg(
                *aliased_columns(
                    ids="binary(array_join(sort_array(collect_list(conv_id)), ','))"
                )
            )
            .repartition("node")
            .sortWithinPartitions("node", "piece")
        )
        joined = self.nodes.join(
            id_chunks.mapInArrow(
                _hash_prefix_batches, "node binary, ends_sha256 binary"
            ),
            "node",
            "left",
        )
        return joined.withColumn(
            "ends_sha256", expr("coalesce(lower(hex(ends_sha256)), sha2('', 256))")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    settings: TrieSettings = TrieSettings(),
) -> PrefixTrie:
    """Build a trie of the ``(role, text)`` sequences in ``turns``. ``conversations`` may add ids that have no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by a content digest. A null role or text is treated
    as empty, and rows with a null ``conv_id`` are ignored. Duplicate rows count as separate turns. Texts are compared
    in full regardless of length, and words are delimited by ASCII whitespace. Other columns are ignored. If there
    are no conversations, the trie has no nodes, not even a root.
    """
    turns = checkpoint(_hash_turns(turns.filter("conv_id IS NOT NULL")))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id IS NOT NULL").select("conv_id"))
    conv_sizes = checkpoint(ids.groupBy("conv_id").count())
    total_size, max_size = conv_sizes.selectExpr(
        "coalesce(sum(count + 1), 0)", "coalesce(max(count), 0)"
    ).collect()[0]
    n_shards = max(
        math.ceil(total_size / settings.shard_prefixes),
        get_task_count(turns.sparkSession),
    )
    band_expr = (
        f"depth DIV {settings.band_depth}" if max_size >= settings.band_depth else None
    )

    prefixes = checkpoint(_build_prefixes(turns, conv_sizes, band_expr))
    # Replicate the last prefix of a band into the next (guest = 1), where it serves as a parent but is not counted.
    is_band_boundary = f"(depth + 1) % {settings.band_depth} = 0 AND NOT ends"
    sharded = (
        prefixes.selectExpr(
            "*", f"explode(IF({is_band_boundary}, array(0, 1), array(0))) AS guest"
        )
        .selectExpr("*", f"depth DIV {settings.band_depth} + guest AS band")
        .selectExpr("*", f"pmod(xxhash64(conv_id), {n_shards}) AS shard")
    )
    node_counts = _with_totals(
        sharded.groupBy(*_SHARD_KEYS).applyInArrow(_count_members, _NODE_COUNTS_SCHEMA)
    )
    if band_expr:
        node_counts = _with_deeper_band_sums(
            checkpoint(node_counts), sharded.filter(f"{is_band_boundary} AND guest = 0")
        )
    max_aggs = {
        name: f"max({name})"
        for name in ("conv_id", "depth", "parent_conv_id", "n_convs")
    }
    sum_aggs = {name: f"sum({name})" for name in ("n_children", *_SUBTREE_SUM_COLUMNS)}
    nodes = (
        node_counts.groupBy(*_SHARD_KEYS)
        .applyInArrow(_sum_subtrees, _SUBTREE_SUMS_SCHEMA)
        .groupBy("node")
        .agg(*aliased_columns(**max_aggs, **sum_aggs))
    )
    return PrefixTrie(nodes, prefixes.filter("ends").select("conv_id", "node"))


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = "coalesce(string(role), '')"
    text = "coalesce(string(text), '')"
    columns = aliased_columns(
        conv_id="bigint(conv_id)",
        content=f"unhex(left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), 32))",
        words=rf"bigint(regexp_count({text}, r'[^\x20\x09-\x0D]+'))",
    )
    return turns.select("turn", *columns)


def _build_prefixes(
    turns: DataFrame, conversations: DataFrame, band_expr: str | None
) -> DataFrame:
    """Return a row for each conversation's root and turns, with ``node`` and ``parent`` digests and an ``ends`` flag."""
    # The root row has null turn and content, so it sorts first.
    with_roots = turns.unionByName(
        conversations.selectExpr("conv_id", "0L AS words"), allowMissingColumns=True
    )
    ranked = with_rank(
        with_roots, ["conv_id"], ["turn", "content"], "place"
    ).selectExpr("*", "place - 1 AS depth")
    terms = {
        f"sum{lane}": f"shiftright(xxhash64({lane}, place, content), 32)"
        for lane in _LANES
    }
    digests = aliased_columns(
        node=f"unhex(md5(concat_ws(',', {', '.join(terms)})))",
        parent=f"unhex(md5(concat_ws(',', {', '.join(f'{name} - {term}' for name, term in terms.items())})))",
    )
    cumulative = OrderedGroups(("conv_id",), ("place",), band_expr).annotate(
        ranked, running_sums=terms
    )
    return cumulative.select(
        "conv_id",
        "depth",
        "words",
        *digests,
        *aliased_columns(ends="place = group_rows"),
    )


def _count_members(prefixes: pa.Table) -> pa.Table:
    """Return a shard's distinct nodes with their local member count, ending count and smallest member id."""
    table = PerfectHash(prefixes["node"])
    slots = table.slots(prefixes["node"])
    row_by_slot = np.empty(len(table), np.int64)
    row_by_slot[slots] = np.arange(len(slots))
    nodes = prefixes.select([*_SHARD_KEYS, "node", "parent", "depth", "words"]).take(
        row_by_slot
    )
    if not nodes.take(slots).equals(prefixes.select(nodes.column_names)):
        raise ArithmeticError("two different prefixes have one digest")

    min_conv_ids = np.full(len(table), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, slots, prefixes["conv_id"].to_numpy())
    member_counts = np.bincount(
        slots[prefixes["guest"].to_numpy() == 0], minlength=len(table)
    )
    ending_counts = np.bincount(
        slots[prefixes["ends"].to_numpy()], minlength=len(table)
    )
    return _with_arrays(
        nodes, members=member_counts, endings=ending_counts, smallest=min_conv_ids
    )


def _with_totals(node_counts: DataFrame) -> DataFrame:
    """Add each node's cross-shard totals and, in the shard where it is ``owned``, its contribution to subtree sums."""
    totals = {
        "n_convs": "sum(members)",
        "n_ends": "sum(endings)",
        "conv_id": "min(smallest)",
    }
    contributions = aliased_columns(
        n_leaves="bigint(owned AND n_ends = n_convs)",
        saved_tokens="IF(owned, (n_convs - 1) * words, 0)",
    )
    return (
        node_counts.select(
            "*",
            *aliased_columns(
                **{
                    name: f"{sql} OVER (PARTITION BY node)"
                    for name, sql in totals.items()
                }
            ),
        )
        .selectExpr("*", "members > 0 AND smallest = conv_id AS owned")
        .select(
            *_SHARD_KEYS,
            "node",
            "parent",
            "depth",
            "conv_id",
            "n_convs",
            "members",
            "owned",
            *contributions,
        )
    )


def _with_deeper_band_sums(
    node_counts: DataFrame, boundary_prefixes: DataFrame
) -> DataFrame:
    """At each conversation's band boundaries, add the contributions of deeper nodes where it is the smallest member."""
    owned = node_counts.filter("owned AND band > 0").groupBy(
        "conv_id", *aliased_columns(band="band - 1")
    )
    next_band_sums = owned.agg(
        *aliased_columns(**{name: f"sum({name})" for name in _SUBTREE_SUM_COLUMNS})
    )
    window = "OVER (PARTITION BY conv_id ORDER BY band DESC)"
    deeper_sums = (
        boundary_prefixes.join(next_band_sums, ["conv_id", "band"], "left")
        .select(
            *_SHARD_KEYS,
            "node",
            *aliased_columns(
                **{name: f"sum({name}) {window}" for name in _SUBTREE_SUM_COLUMNS}
            ),
        )
        .groupBy(*_SHARD_KEYS, "node")
        .agg(
            *aliased_columns(
                **{f"deeper_{name}": f"sum({name})" for name in _SUBTREE_SUM_COLUMNS}
            )
        )
    )
    sums = {
        name: expr(f"{name} + coalesce(deeper_{name}, 0)")
        for name in _SUBTREE_SUM_COLUMNS
    }
    return (
        node_counts.join(deeper_sums, [*_SHARD_KEYS, "node"], "left")
        .withColumns(sums)
        .select(*node_counts.columns)
    )


def _sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Compute the parent's ``conv_id``, partial child count and partial subtree sums for each node in a shard."""
    table = PerfectHash(nodes["node"])
    nodes = nodes.take(np.argsort(table.slots(nodes["node"])))
    parents = table.slots(nodes["parent"])
    depths = nodes["depth"].to_numpy()
    children = np.flatnonzero(parents != ABSENT)
    children = children[np.argsort(-depths[children])]

    sums = {name: nodes[name].to_numpy().copy() for name in _SUBTREE_SUM_COLUMNS}
    for level in np.split(children, np.flatnonzero(np.diff(depths[children])) + 1):
        for values in sums.values():
            np.add.at(values, parents[level], values[level])
    has_local_members = nodes["members"].to_numpy() > 0
    return _with_arrays(
        nodes.select(["node", "conv_id", "depth", "n_convs"]),
        parent_conv_id=pa.array(
            nodes["conv_id"].to_numpy()[parents], mask=parents == ABSENT
        ),
        n_children=np.bincount(
            parents[children][nodes["owned"].to_numpy()[children]], minlength=len(table)
        ),
        **{name: values * has_local_members for name, values in sums.items()},
    )


def _with_arrays(table: pa.Table, **arrays: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | arrays)


def _hash_prefix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict[str, bytes]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            hasher, separator = hashlib.sha256(), b""
            for _, ids in node_chunks:
                hasher.update(separator + ids)
                separator = b","
            yield {"node": node, "ends_sha256": hasher.digest()}

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
