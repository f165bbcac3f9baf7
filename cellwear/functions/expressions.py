"""Helpers for building Spark SQL expressions.

Expressions are composed as strings and parsed once by ``aliased_columns``. Wide feature projections then cost one
JVM call per column instead of one per operator.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number that uses a period as the decimal separator.
DECIMAL_NUMBER_PATTERN = (
    "^ *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *$"
)
# A KLL sketch of this size has a normalized rank error of at most about 0.0005.
QUANTILE_SKETCH_SIZE = 8000


def aliased_exprs(**expressions: str) -> list[str]:
    """Return one aliased SQL expression per keyword argument, for ``selectExpr``."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(expr) for expr in aliased_exprs(**expressions)]


def evaluate_once(**expressions: str) -> str:
    """Wrap expensive columns in one generator expression, which Spark does not inline into downstream filters."""
    return f"inline_outer(array(struct({', '.join(aliased_exprs(**expressions))})))"


def double_literal(value: float) -> str:
    """Return a double literal. A bare ``1.1`` is parsed as a decimal, which compares differently at a boundary."""
    return f"double('{float(value)!r}')"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum doubles pairwise to keep the expression tree shallow when there are many terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def all_finite(*columns: str) -> str:
    """Return a predicate that is true when none of the columns is null, NaN or infinite."""
    return (
        "(" + " AND ".join(f"abs({column}) < double('inf')" for column in columns) + ")"
    )


def nan_as_null(column: str) -> str:
    """Replace NaN with null. Spark sorts NaN above every number and includes it in aggregates, which skip nulls."""
    return f"nanvl({column}, NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double; null if invalid. A plain cast would also accept values like NaN or 1d."""
    return (
        f"IF({text} RLIKE '{DECIMAL_NUMBER_PATTERN}', try_cast({text} AS double), NULL)"
    )


def quantile_sketch(column: str, size: int = QUANTILE_SKETCH_SIZE) -> str:
    """Aggregate a column into a mergeable KLL quantile sketch that stays small regardless of row count."""
    return f"kll_sketch_agg_double({column}, {size})"


def sketch_quantiles(sketch: str, probabilities: Iterable[float]) -> str:
    """Extract an array of quantiles from a ``quantile_sketch``; null if the sketch is empty."""
    ranks = ", ".join(f"{probability!r}D" for probability in probabilities)
    return f"IF(kll_sketch_get_n_double({sketch}) > 0, kll_sketch_get_quantile_double({sketch}, array({ranks})), NULL)"


def approximate_quantiles(column: str, probabilities: Iterable[float]) -> str:
    """Aggregate a column into an array of approximate quantiles; null if there are no values."""
    return sketch_quantiles(quantile_sketch(column), probabilities)


def vector(columns: Iterable[str]) -> str:
    """Assemble the columns into an array of doubles, preserving nulls."""
    return f"CAST(array({', '.join(f'double(`{column}`)' for column in columns)}) AS array<double>)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def last_elements(array: str, count: int) -> str:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return f"slice({array}, greatest(size({array}) - {count} + 1, 1), {count})"


def array_mean(array: str) -> str:
    """Return the mean of an array of doubles; null if it is empty."""
    return f"try_divide(aggregate({array}, 0D, (total, item) -> total + item), size({array}))"


def array_stddev(array: str, mean: str) -> str:
    """Return the sample standard deviation of an array given its ``mean``; null for fewer than two elements."""
    sum_squares = f"aggregate({array}, 0D, (total, item) -> total + (item - {mean}) * (item - {mean}))"
    return f"IF(size({array}) > 1, sqrt({sum_squares} / (size({array}) - 1)), NULL)"


def sorted_quantile(array: str, probability: str) -> str:
    """Return the linearly interpolated quantile of a sorted array; null if it is empty."""
    position = f"(({probability}) * (size({array}) - 1))"
    lower = f"get({array}, int(floor({position})))"
    upper = f"get({array}, int(ceil({position})))"
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"
