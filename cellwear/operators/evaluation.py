"""Accuracy reports over predictions with the columns ``y_true`` and ``y_pred``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellwear.functions.expressions import (
    approximate_quantiles,
    double_literal,
    all_finite,
    aliased_columns,
)
from cellwear.functions.metrics import coverage, mae, mape, rmse
from cellwear.operators.fleet import EARLY_LIFE_CYCLES
from cellwear.settings import EvaluationSettings

EVALUATION_KEYS = ("model_version", "eval_set")


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions where both ``y_true`` and ``y_pred`` are finite."""
    return predictions.filter(all_finite("y_true", "y_pred"))


def compute_error_metrics(
    predictions: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute the row count, RMSE, MAE, MAPE and any ``extra_aggs`` per group."""
    metrics = aliased_columns(
        n_rows="count(*)", rmse=rmse(), mae=mae(), mape=mape(), **extra_aggs
    )
    return filter_finite_predictions(predictions).groupBy(*by).agg(*metrics)


def early_warning_leads(
    predictions: DataFrame,
    by: Sequence[str] = (*EVALUATION_KEYS, "cell_id"),
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Return each cell's first alarm cycle and the true RUL at that cycle. Later predictions do not clear the alarm.

    If a cycle was scored more than once, the lowest ``prediction_id`` breaks the tie.
    """
    sort_keys = ", ".join(
        name for name in ("cycle_index", "prediction_id") if name in predictions.columns
    )
    first_alarm_expr = f"min(IF(y_pred <= {double_literal(settings.alarm_rul)}, struct({sort_keys}, y_true), NULL))"
    return (
        filter_finite_predictions(predictions)
        .groupBy(*by)
        .agg(*aliased_columns(alarm=first_alarm_expr))
        .select(
            *by,
            *aliased_columns(
                alarm_cycle="alarm.cycle_index",
                lead_cycles="alarm.y_true",
                warned_in_time=f"coalesce(alarm.y_true >= {double_literal(settings.required_lead)}, false)",
            ),
        )
    )


def evaluation_report(
    predictions: DataFrame,
    cell_key: Sequence[str] = ("cell_id",),
    settings: EvaluationSettings = EvaluationSettings(),
) -> DataFrame:
    """Report errors, interval coverage and the percentage of cells warned in time, per model and evaluation set."""
    has_intervals = "lower_bound" in predictions.columns
    error_metrics = compute_error_metrics(
        predictions,
        EVALUATION_KEYS,
        coverage=coverage() if has_intervals else "double(NULL)",
    )
    warning_rates = (
        early_warning_leads(predictions, [*EVALUATION_KEYS, *cell_key], settings)
        .groupBy(*EVALUATION_KEYS)
        .agg(
            *aliased_columns(
                n_cells="count(*)",
                early_warning_rate="100 * count_if(warned_in_time) / count(*)",
            )
        )
    )
    return error_metrics.join(warning_rates, list(EVALUATION_KEYS)).selectExpr(
        *EVALUATION_KEYS,
        "n_rows",
        "n_cells",
        "rmse",
        "mae",
        "mape",
        "coverage",
        "early_warning_rate",
    )


def interval_coverage(predictions: DataFrame) -> DataFrame:
    """Compute prediction interval coverage and mean width per model, evaluation set and confidence level."""
    return (
        predictions.filter(
            all_finite("y_true", "lower_bound", "upper_bound", "confidence_level")
        )
        .groupBy(*EVALUATION_KEYS, "confidence_level")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_covered="count_if(y_true >= lower_bound AND y_true <= upper_bound)",
                coverage=coverage(),
                mean_width="avg(upper_bound - lower_bound)",
            )
        )
    )


def generalization_check(
    predictions: DataFrame,
    tolerance: float = EvaluationSettings.generalization_tolerance,
) -> DataFrame:
    """Check that each model's validation RMSE exceeds its test RMSE by at most the relative ``tolerance``."""
    rmse_exprs = {
        f"{name}_rmse": rmse(f"IF(eval_set = '{name}', y_true, NULL)")
        for name in ("test", "validation")
    }
    check_columns = aliased_columns(
        rmse_increase="try_divide(validation_rmse, test_rmse) - 1",
        passed=f"validation_rmse <= {double_literal(1 + tolerance)} * test_rmse",
    )
    return (
        filter_finite_predictions(predictions)
        .groupBy("model_version")
        .agg(*aliased_columns(**rmse_exprs))
        .select("*", *check_columns)
    )


def compare_models(
    predictions: DataFrame,
    baseline: str,
    margin: float = EvaluationSettings.promotion_margin,
) -> DataFrame:
    """Flag the model to deploy: the simpler ``baseline``, unless the best improves test RMSE by over ``margin``."""
    test_metrics = compute_error_metrics(
        predictions.filter("eval_set = 'test'"), EVALUATION_KEYS
    )
    window_clause = "OVER (PARTITION BY eval_set)"
    return (
        test_metrics.withColumn("is_baseline", col("model_version") == baseline)
        .select(
            "*",
            *aliased_columns(
                baseline_rmse=f"max(IF(is_baseline, rmse, NULL)) {window_clause}",
                best=f"min_by(model_version, struct(rmse, model_version)) {window_clause}",
            ),
        )
        .selectExpr("*", "1 - try_divide(rmse, baseline_rmse) AS gain")
        .selectExpr(
            "model_version",
            "n_rows",
            "rmse",
            "gain",
            f"IF(baseline_rmse IS NULL OR max(gain) {window_clause} > {double_literal(margin)},"
            " model_version = best, is_baseline) AS chosen",
        )
    )


def early_life_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics separately for early cycles (before a degradation trend is visible) and later cycles."""
    stage_columns = aliased_columns(
        life_stage=f"IF(cycle_index <= {EARLY_LIFE_CYCLES}, 'early', 'later')"
    )
    metrics = aliased_columns(
        n_rows="count(*)",
        n_cells="count(DISTINCT cell_id)",
        rmse=rmse(),
        mae=mae(),
        bias="avg(y_pred - y_true)",
    )
    return (
        filter_finite_predictions(predictions)
        .groupBy(*EVALUATION_KEYS, *stage_columns)
        .agg(*metrics)
    )


def compute_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of the absolute error."""
    abs_error = "abs(y_pred - y_true)"
    quantile_array = approximate_quantiles(abs_error, (0.5, 0.9, 0.99))
    quantile_exprs = {
        name: f"{quantile_array}[{index}]"
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    metrics = aliased_columns(
        n_rows="count(*)", **quantile_exprs, max_error=f"max({abs_error})"
    )
    return (
        filter_finite_predictions(predictions).groupBy(*EVALUATION_KEYS).agg(*metrics)
    )
