"""Jobs that score a cycle table with a saved tree model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cellwear.functions.expressions import double_literal, aliased_columns
from cellwear.models.attribution import shap_values
from cellwear.models.registry import Model
from cellwear.models.trees import TreeModel
from cellwear.operators.catalog import join_catalog
from cellwear.operators.evaluation import evaluation_report
from cellwear.operators.features import build_scoring_features
from cellwear.operators.fleet import with_applicability
from cellwear.operators.forecast import (
    compute_expected_failures,
    estimate_failure_risks,
)
from cellwear.operators.intervals import with_residual_intervals
from cellwear.operators.ordered import build_cell_histories
from cellwear.operators.splits import build_split_features
from cellwear.plans.reporting import as_log
from cellwear.runtime import checkpoint
from cellwear.schemas import CELL_KEY, CYCLE_KEY
from cellwear.settings import Settings
from cellwear.sources.tables import write_table


def predict_cycles(
    model: Model,
    cycles: DataFrame,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write ``predictions`` for every cycle after warm-up, for both end-of-life and in-service cells."""
    predictions = model.predict(
        build_scoring_features(join_catalog(cycles, catalog), settings.features)
    )
    output_df = predictions.select(
        *CYCLE_KEY, "rul", "predicted_rul", lit(model.version).alias("model_version")
    )
    return write_table(output_df, f"{output_folder}/predictions")


def explain_test_cells(
    model: TreeModel,
    cycles: DataFrame,
    output_folder: str,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write SHAP ``attributions`` for every labelled cycle of the test cells."""
    test_features = build_split_features(
        cycles, catalog, holdout, settings.features, only=["test"]
    )
    return write_table(
        shap_values(model, test_features), f"{output_folder}/attributions"
    )


def predict_cycle_intervals(
    model: Model,
    cycles: DataFrame,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Predict RUL for every cycle after warm-up, with intervals based on the model's test-set residuals."""
    features = build_scoring_features(join_catalog(cycles, catalog), settings.features)
    intervals = _predict_with_intervals(
        model, features, cycles, catalog, holdout, settings
    )
    return intervals.select(
        *CYCLE_KEY, "rul_cycles", "lower_bound", "upper_bound", "confidence_level"
    )


def build_holdout_report(
    model: Model,
    cycles: DataFrame,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report a model's errors, interval coverage and early-warning rate on the test and validation cells.

    The intervals are fitted on the test cells, so only the coverage on the validation cells is informative.
    """
    features = build_split_features(
        cycles, catalog, holdout, settings.features, only=["test", "validation"]
    )
    intervals = checkpoint(
        _predict_with_intervals(
            model, features, cycles, catalog, holdout, settings
        ).select(*CYCLE_KEY, "split", "rul", "rul_cycles", "lower_bound", "upper_bound")
    )
    return evaluation_report(
        as_log(intervals, model.version, "rul_cycles"), CELL_KEY, settings.evaluation
    )


def replacement_watchlist(
    model: TreeModel,
    cycles: DataFrame,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each in-service cell's latest prediction, flagged ``due`` if its lower bound is at most ``alarm_rul``."""
    latest_cycles = _get_latest_in_service_cycles(cycles, catalog, settings)
    due_cols = aliased_columns(
        due=f"lower_bound <= {double_literal(settings.evaluation.alarm_rul)}"
    )
    return _predict_with_intervals(
        model, latest_cycles, cycles, catalog, holdout, settings
    ).select(
        *CYCLE_KEY,
        "soh",
        "rul_cycles",
        "lower_bound",
        "upper_bound",
        *due_cols,
        "in_range",
    )


def forecast_replacements(
    model: TreeModel,
    cycles: DataFrame,
    output_folder: str,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return the ``forecast``: expected failures of in-service cells per series and horizon.

    Also writes ``risks``: each cell's failure probability, based on its latest prediction and the model's
    test-set residuals. Horizons are measured from each cell's last cycle.
    """
    latest_predictions = model.predict(
        _get_latest_in_service_cycles(cycles, catalog, settings)
    )
    cells = latest_predictions.selectExpr(
        *CYCLE_KEY, "predicted_rul AS rul_cycles", "in_range"
    )
    test_predictions = model.predict(
        build_split_features(cycles, catalog, holdout, settings.features, only=["test"])
    )
    risks = write_table(
        estimate_failure_risks(cells, test_predictions, settings.evaluation.horizons),
        f"{output_folder}/risks",
    )
    return write_table(compute_expected_failures(risks), f"{output_folder}/forecast")


def _get_latest_in_service_cycles(
    cycles: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    histories = build_cell_histories(cycles)
    annotated_cycles = histories.with_totals(
        join_catalog(cycles, catalog), n_labels="count(rul)", latest="max(cycle_index)"
    )
    in_service_features = build_scoring_features(
        annotated_cycles.filter("n_labels = 0"), settings.features, histories
    )
    return with_applicability(
        in_service_features.filter("cycle_index = latest"), catalog
    )


def _predict_with_intervals(
    model: Model,
    features: DataFrame,
    cycles: DataFrame,
    catalog: DataFrame,
    holdout: DataFrame,
    settings: Settings,
) -> DataFrame:
    test_features = build_split_features(
        cycles, catalog, holdout, settings.features, only=["test"]
    )
    return with_residual_intervals(
        model.predict(features),
        model.predict(test_features),
        settings.intervals.confidence,
    )
