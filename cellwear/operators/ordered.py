"""Window calculations over ordered groups that stay parallel under data skew.

A plain window sends a whole group to one task. That is the fastest plan for small groups, so
``build_cell_histories`` and ``with_rank`` first run a small job to check group sizes. If a group may exceed
``spark.cellwear.maxGroupRows``, groups are split into contiguous slices; windows then run per slice and are
combined across the group using one summary row per slice. Both plans return the same rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from cellwear.functions.expressions import (
    aliased_exprs,
    double_literal,
    aliased_columns,
)
from cellwear.runtime import broadcast_if_small, checkpoint, get_task_count
from cellwear.schemas import CELL_KEY

MAX_GROUP_ROWS_OPTION = "spark.cellwear.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# A running sum of 1 gives the row number within a group.
POSITION_EXPRS = {"position": "1"}

# Maps each aggregate to the function that merges its per-slice partial results.
_MERGE_FUNCTIONS = {"min": "min", "max": "max", "sum": "sum", "count": "sum"}
_WINDOW_PLACEHOLDER = "<window>"
_EMPTY_MAPPING = MappingProxyType({})


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_OPTION, str(DEFAULT_MAX_GROUP_ROWS)))


def rolling_expr(agg_expr: str, window_size: int) -> str:
    """Build a lookback expression that aggregates the last ``window_size`` rows, including the current row."""
    return f"{agg_expr} OVER ({_WINDOW_PLACEHOLDER} ROWS {window_size - 1} PRECEDING)"


def lag_expr(column: str, offset: int, default: str = "NULL") -> str:
    """Build a lookback expression for the value ``offset`` rows back, or ``default`` if there is no such row."""
    return f"lag({column}, {offset}, {default}) OVER ({_WINDOW_PLACEHOLDER})"


@dataclass(frozen=True)
class OrderedGroups:
    """A window specification that groups rows by non-null ``keys`` and sorts them by ``order``.

    ``slice_by`` is an expression that is non-decreasing in the sort order, or None to disable slicing.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_by: str | None = None

    def with_totals(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Add group-level aggregates. Shorthand for ``annotate`` with only ``totals``."""
        return self.annotate(df, totals=aggregates)

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add ``position``, the 1-based row number within each group."""
        return self.annotate(df, running_sums=POSITION_EXPRS)

    def annotate(
        self,
        df: DataFrame,
        totals: Mapping[str, str] = _EMPTY_MAPPING,
        running_sums: Mapping[str, str] = _EMPTY_MAPPING,
        lookback: Mapping[str, str] = _EMPTY_MAPPING,
        reach: int = 0,
    ) -> DataFrame:
        """Add window columns, given as mappings of name to SQL expression, with a single shuffle of ``df``.

        ``totals`` aggregate the whole group, each with one call to min, max, sum or count. ``running_sums``
        are non-null values summed up to the current row. ``lookback`` expressions are built with ``rolling_expr``
        and ``lag_expr`` and look at most ``reach`` rows back; they require ordering by distinct integers.
        """

        def build_window_exprs(
            keys: Sequence[str], summands: Mapping[str, str]
        ) -> dict[str, str]:
            ordered_window = _window_spec_sql(keys, self.order)
            unbounded_window = f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            return (
                {
                    name: f"{sql} OVER ({unbounded_window})"
                    for name, sql in totals.items()
                }
                | {
                    name: f"sum({sql}) OVER ({ordered_window} ROWS UNBOUNDED PRECEDING)"
                    for name, sql in summands.items()
                }
                | {
                    name: sql.replace(_WINDOW_PLACEHOLDER, ordered_window)
                    for name, sql in lookback.items()
                }
            )

        if self.slice_by is None:
            return _with_columns(df, build_window_exprs(self.keys, running_sums))

        sliced_df = _with_columns(df, {"_slice": self.slice_by})
        context_df = broadcast_if_small(
            self._slice_context(sliced_df, totals, running_sums, reach)
        )
        # Replicate each slice's trailing rows into later slices for lookback; drop the copies after the windows run.
        target_slices_expr = f"explode(array_append(IF({self.order[0]} >= _lend_from, _borrowers, array()), _slice))"
        replicated_df = _with_columns(
            sliced_df.join(context_df, [*self.keys, "_slice"], "left"),
            {"_host": target_slices_expr if reach else "_slice"},
        )
        local_summands = {
            name: f"IF(_host = _slice, {sql}, 0)" for name, sql in running_sums.items()
        }
        window_exprs = build_window_exprs([*self.keys, "_host"], local_summands)
        window_exprs |= {
            name: f"coalesce(_total_{name}, {window_exprs[name]})" for name in totals
        }
        window_exprs |= {
            name: f"coalesce(_before_{name}, 0) + {window_exprs[name]}"
            for name in running_sums
        }
        return (
            _with_columns(replicated_df, window_exprs)
            .filter("_host = _slice")
            .selectExpr(*df.columns, *window_exprs)
        )

    def _slice_context(
        self,
        sliced_df: DataFrame,
        totals: Mapping[str, str],
        running_sums: Mapping[str, str],
        reach: int,
    ) -> DataFrame:
        """Compute group totals, running-sum offsets and lookback overlap for each slice of a multi-slice group."""
        group_window = _window_spec_sql(self.keys)
        ordered_window = _window_spec_sql(self.keys, ["_slice"])
        preceding_window = (
            f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        agg_exprs = {"_slices": f"count(*) OVER ({group_window})"}
        for name, sql in totals.items():
            agg_exprs[f"_total_{name}"] = (
                f"{_MERGE_FUNCTIONS[sql.partition('(')[0]]}({sql}) OVER ({group_window})"
            )
        for name, sql in running_sums.items():
            agg_exprs[f"_before_{name}"] = f"sum(sum({sql})) OVER ({preceding_window})"
        if reach:
            # Distinct integers increase by at least one per row, so a slice's trailing rows are at or above this bound.
            agg_exprs["_lend_from"] = f"min({self.order[0]}) + count(*) - {reach}"
            agg_exprs["_start"] = (
                f"coalesce(sum(count(*)) OVER ({preceding_window}), 0)"
            )
            agg_exprs["_end"] = f"sum(count(*)) OVER ({ordered_window})"
        context_df = (
            sliced_df.groupBy(*self.keys, "_slice")
            .agg(*aliased_columns(**agg_exprs))
            .filter("_slices > 1")
        )
        if reach:
            following_window = (
                f"{ordered_window} ROWS BETWEEN 1 FOLLOWING AND {reach} FOLLOWING"
            )
            following_slices_expr = (
                f"collect_list(struct(_slice, _start)) OVER ({following_window})"
            )
            target_slices_expr = (
                f"filter(_later, other -> other._start - _end < {reach})._slice"
            )
            context_df = _with_columns(
                _with_columns(context_df, {"_later": following_slices_expr}),
                {"_borrowers": target_slices_expr},
            ).drop("_later")
        return context_df


def build_cell_histories(df: DataFrame) -> OrderedGroups:
    """Build per-cell groups ordered by cycle, valid for ``df`` or any cycle table derived from it.

    A cell has at most one row per cycle index, so slicing is unnecessary when all indexes are non-negative and
    below the group size limit. On Parquet that check is answered from the file statistics.
    """
    max_rows = max_group_rows(df.sparkSession)
    within_limit = df.filter(f"cycle_index < 0 OR cycle_index >= {max_rows}").isEmpty()
    return OrderedGroups(
        CELL_KEY,
        ("cycle_index",),
        None if within_limit else f"floor(cycle_index / {max_rows})",
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank_col`` and the group size as ``group_rows``.

    ``order_cols`` must have no ties. Without ``keys`` the whole table is one group, which is always sliced.
    ``df`` is read more than once, so pass a scan or a checkpoint.
    """
    spark = df.sparkSession
    groups = OrderedGroups(tuple(keys), tuple(order_cols))
    if (
        not keys
        or not df.groupBy(*keys)
        .count()
        .filter(f"count > {max_group_rows(spark)}")
        .isEmpty()
    ):
        # Range boundaries are sampled, so checkpoint to keep the slices stable before counting them.
        partitioned_df = df.repartitionByRange(
            get_task_count(spark), *keys, *order_cols
        )
        df = checkpoint(
            _with_columns(partitioned_df, {"_range": "spark_partition_id()"})
        )
        groups = OrderedGroups(groups.keys, groups.order, "_range")
    return groups.annotate(
        df, totals={"group_rows": "count(*)"}, running_sums={rank_col: "1"}
    ).drop("_range")


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreak_cols: Sequence[str],
    **probabilities: float,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of a non-null column per group.

    Uses ranks because Spark's ``percentile`` would hold all values of a group in the memory of one task.
    """
    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = f"({double_literal(probability)} * (group_rows - 1))"
        lower_value = f"max(IF(_rank - 1 = floor({position}), {value_col}, NULL))"
        upper_value = f"max(IF(_rank - 1 = ceil({position}), {value_col}, NULL))"
        quantile_exprs[name] = (
            f"{lower_value} + max({position} - floor({position})) * ({upper_value} - {lower_value})"
        )
    return (
        with_rank(df, keys, [value_col, *tiebreak_cols], "_rank")
        .groupBy(*keys)
        .agg(*aliased_columns(**quantile_exprs))
    )


def _with_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.selectExpr("*", *aliased_exprs(**expressions))


def _window_spec_sql(keys: Sequence[str], order_cols: Sequence[str] = ()) -> str:
    clauses = {"PARTITION BY": keys, "ORDER BY": order_cols}
    return " ".join(
        f"{clause} {', '.join(columns)}"
        for clause, columns in clauses.items()
        if columns
    )
