"""The series catalog: one row per cell family with its dataset, nominal capacity and chemistry.

Catalog joins use no broadcast hint. Spark auto-broadcasts it if it is small enough and uses a shuffle join otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwear.runtime import collect_bounded

DATASETS = ("primary", "external")
MAX_SERIES = 10_000


def resolve_series(
    catalog: DataFrame, requested: Sequence[str] | None = None
) -> list[str]:
    """Return the series to process: those requested, or by default all that have a nominal capacity.

    State of health requires a nominal capacity, so requesting a series without one raises ``ValueError``.
    """
    valid_df = catalog.filter("nominal_capacity_ah > 0").select("series")
    valid_series = collect_bounded(valid_df, MAX_SERIES, "the series catalog")[
        "series"
    ].to_pylist()
    if requested is None:
        return sorted(valid_series)
    if invalid_series := sorted(set(requested) - set(valid_series)):
        raise ValueError(f"no nominal capacity for series: {', '.join(invalid_series)}")
    return sorted(set(requested))


def filter_by_series(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Filter to the given series. On a table partitioned by series, the other partitions are pruned."""
    return df.filter(col("series").isin(list(series)))


def join_catalog(df: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Inner join to the catalog on ``series``, adding the given catalog columns."""
    return df.join(catalog.select("series", *columns), "series")
