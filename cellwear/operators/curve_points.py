"""Aggregate each cycle's samples into curves of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cellwear.functions.expressions import double_literal, all_finite, aliased_columns
from cellwear.runtime import broadcast_if_small, checkpoint
from cellwear.schemas import CYCLE_KEY
from cellwear.settings import FeatureSettings

CHARGE_CONDITION = "current_a > 0"
DISCHARGE_CONDITION = "current_a < 0"

# Cycles with more samples than this are downsampled before being collected in a single task.
MAX_CURVE_POINTS_OPTION = "spark.cellwear.maxCurvePoints"
DEFAULT_MAX_CURVE_POINTS = 20_000
# Expected number of rows sampled from a cycle at the limit. Cycles above half this count are flagged as dense.
PROBES_AT_LIMIT = 200
MAX_BROADCAST_CYCLES = 100_000
JOIN_SALTS = 64

_CURVE_KEYS = (*CYCLE_KEY, "kind")


@dataclass(frozen=True)
class CurveKind:
    """A curve definition: its sample filter, its axes and how its derivative is interpreted.

    If ``valleys`` is set, the extrema of interest are minima and the area integrates the absolute derivative.
    Otherwise they are maxima and only the positive part is integrated.
    """

    name: str
    phase: str
    x: str
    y: str
    valleys: bool
    bins: int
    x_range: tuple[float, float] | None = None

    @property
    def condition(self) -> str:
        """SQL predicate that selects the samples for this curve kind."""
        conditions = [self.phase, all_finite("current_a", self.x, self.y)]
        if self.x_range:
            conditions += [
                f"{self.x} >= {double_literal(self.x_range[0])}",
                f"{self.x} <= {double_literal(self.x_range[1])}",
            ]
        return f"({' AND '.join(conditions)})"


# Incremental capacity (dQ/dV) has peaks on charge; differential voltage (dV/dQ) has valleys on discharge.
ICA = CurveKind(
    "ica",
    CHARGE_CONDITION,
    "voltage_v",
    "charge_capacity_ah",
    False,
    FeatureSettings.ica_bins,
)
DVA = CurveKind(
    "dva",
    DISCHARGE_CONDITION,
    "discharge_capacity_ah",
    "voltage_v",
    True,
    FeatureSettings.dva_bins,
)


def configure_curve_kinds(settings: FeatureSettings) -> tuple[CurveKind, CurveKind]:
    """Return the ICA and DVA kinds with the grid sizes and voltage range from ``settings``."""
    return (
        replace(ICA, bins=settings.ica_bins, x_range=settings.ica_voltage_range),
        replace(DVA, bins=settings.dva_bins),
    )


def aggregate_curves(
    samples: DataFrame,
    kinds: Sequence[CurveKind],
    selected_cycles: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cycle that has a curve, with a struct of ``n_points`` and sorted ``points`` per kind.

    A curve with fewer than two distinct x values is null. Dense cycles are downsampled first.
    If ``selected_cycles`` (a materialised table) is given, other cycles are dropped before their points are collected.
    """
    point_exprs = {
        kind.name: f"IF({kind.condition}, struct({kind.x} AS x, {kind.y} AS y), NULL)"
        for kind in kinds
    }
    sample_filter = (
        f"cycle_index IS NOT NULL AND ({' OR '.join(kind.phase for kind in kinds)})"
    )
    points = samples.filter(sample_filter).select(
        *CYCLE_KEY, *aliased_columns(**point_exprs)
    )

    selected_keys = (
        None
        if selected_cycles is None
        else broadcast_if_small(selected_cycles.select(*CYCLE_KEY))
    )

    def filter_selected_cycles(df: DataFrame) -> DataFrame:
        return (
            df
            if selected_keys is None
            else df.join(selected_keys, list(CYCLE_KEY), "left_semi")
        )

    # Split off dense cycles first so that their raw points do not skew the semi join to the selected cycles.
    dense = _DenseCycles.find(points)
    if dense is None:
        curves = _aggregate_all_points(filter_selected_cycles(points), kinds)
    else:
        non_dense_points = filter_selected_cycles(
            dense.join(points, dense.cycles, CYCLE_KEY, "left_anti")
        )
        curves = _aggregate_all_points(non_dense_points, kinds).unionByName(
            filter_selected_cycles(_aggregate_downsampled_points(points, kinds, dense))
        )

    valid_curve_exprs = {
        name: f"IF(get({name}.points, 0).x < try_element_at({name}.points, -1).x, {name}, NULL)"
        for name in point_exprs
    }
    return curves.select(*CYCLE_KEY, *aliased_columns(**valid_curve_exprs)).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in point_exprs)
    )


@dataclass(frozen=True)
class _DenseCycles:
    """Keys of the cycles to downsample, and whether there are few enough to broadcast."""

    cycles: DataFrame
    few: bool

    @classmethod
    def find(cls, points: DataFrame) -> "_DenseCycles | None":
        """Detect dense cycles from a random sample. Estimates suffice because downsampling does not change results."""
        spark = points.sparkSession
        max_points = int(
            spark.conf.get(MAX_CURVE_POINTS_OPTION, str(DEFAULT_MAX_CURVE_POINTS))
        )
        fraction = min(PROBES_AT_LIMIT / max_points, 1.0)
        sampled_counts = (
            points.select(*CYCLE_KEY)
            .sample(fraction, seed=0)
            .groupBy(*CYCLE_KEY)
            .count()
        )
        cycles = sampled_counts.filter(
            f"count > {double_literal(max_points * fraction / 2)}"
        ).drop("count")
        collected_keys = cycles.limit(MAX_BROADCAST_CYCLES + 1).toArrow()
        if collected_keys.num_rows > MAX_BROADCAST_CYCLES:
            return cls(checkpoint(cycles), few=False)
        return (
            cls(spark.createDataFrame(collected_keys, cycles.schema), few=True)
            if collected_keys.num_rows
            else None
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join ``df`` to a dense-cycle lookup table, using a broadcast or salted join to avoid skew."""
        if self.few:
            return df.join(broadcast(lookup), list(keys), how)
        salted = df.selectExpr("*", f"pmod(hash(*), {JOIN_SALTS}) AS salt")
        replicated_lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, {JOIN_SALTS - 1})) AS salt"
        )
        return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _aggregate_all_points(points: DataFrame, kinds: Sequence[CurveKind]) -> DataFrame:
    collect_exprs = {kind.name: f"collect_list({kind.name})" for kind in kinds}
    curve_exprs = {
        name: f"struct(bigint(size({collect_expr})) AS n_points, sort_array({collect_expr}) AS points)"
        for name, collect_expr in collect_exprs.items()
    }
    return points.groupBy(*CYCLE_KEY).agg(*aliased_columns(**curve_exprs))


def _aggregate_downsampled_points(
    points: DataFrame, kinds: Sequence[CurveKind], dense: _DenseCycles
) -> DataFrame:
    """Aggregate dense curves, keeping only the first and last point in each grid interval.

    Interpolation reads only the nearest point on either side of a grid point, so the resampled values are
    unchanged while each curve shrinks to at most twice its grid size.
    """
    # Sensor readings have low cardinality, so grouping by x first removes most rows cheaply.
    points_by_x = checkpoint(
        dense.join(points, dense.cycles, CYCLE_KEY, "left_semi")
        .unpivot(list(CYCLE_KEY), [kind.name for kind in kinds], "kind", "point")
        .filter("point IS NOT NULL")
        .groupBy(*_CURVE_KEYS, "point.x")
        .agg(
            *aliased_columns(
                lowest="min(point.y)", highest="max(point.y)", n_points="count(*)"
            )
        )
    )
    n_intervals = f"CASE kind {' '.join(f'WHEN {kind.name!r} THEN {kind.bins - 1}' for kind in kinds)} END"
    grids = points_by_x.groupBy(*_CURVE_KEYS).agg(
        *aliased_columns(origin="min(x)", step=f"(max(x) - min(x)) / {n_intervals}")
    )
    nearest_index = "rint(try_divide(x - origin, step))"
    endpoints = "array(min(struct(x, lowest AS y)), max(struct(x, highest AS y)))"
    downsampled = (
        dense.join(points_by_x, grids, _CURVE_KEYS, "inner")
        .groupBy(
            *_CURVE_KEYS,
            *aliased_columns(
                gap=f"{nearest_index} + int(x > origin + {nearest_index} * step)"
            ),
        )
        .agg(*aliased_columns(ends=endpoints, n_points="sum(n_points)"))
    )
    curve_exprs = {
        kind.name: f"""struct(sum(n_points) FILTER (WHERE kind = '{kind.name}') AS n_points,
            sort_array(flatten(collect_list(ends) FILTER (WHERE kind = '{kind.name}'))) AS points)"""
        for kind in kinds
    }
    return downsampled.groupBy(*CYCLE_KEY).agg(*aliased_columns(**curve_exprs))
