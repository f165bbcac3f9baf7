"""Accuracy metrics as SQL aggregate expressions, usable with any grouping in batch or streaming queries."""

from cellwear.functions.expressions import all_finite


def rmse(actual: str = "y_true", predicted: str = "y_pred") -> str:
    """Root mean squared error."""
    return f"sqrt(avg(({predicted} - {actual}) * ({predicted} - {actual})))"


def mae(actual: str = "y_true", predicted: str = "y_pred") -> str:
    """Mean absolute error."""
    return f"avg(abs({predicted} - {actual}))"


def mape(actual: str = "y_true", predicted: str = "y_pred") -> str:
    """Mean absolute percentage error. Skips actual values of 0, which every cell reaches at end of life."""
    return f"100 * avg(abs(try_divide({predicted} - {actual}, {actual})))"


def coverage(
    actual: str = "y_true", lower: str = "lower_bound", upper: str = "upper_bound"
) -> str:
    """Fraction of actual values within their prediction interval (inclusive), among rows with finite bounds."""
    return f"avg(IF({all_finite(lower, upper)}, double({actual} >= {lower} AND {actual} <= {upper}), NULL))"
