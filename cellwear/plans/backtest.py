"""Backtest deployed models on end-of-life cells to evaluate the models and calibrate the network.

A cycle is backtested if the history up to it forms a valid request. It gets the same prediction that would have
been served at that point, so no estimate uses a label, a later cycle or another cell, and no model is trained.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cellwear.functions.expressions import all_finite, aliased_columns
from cellwear.models.calibration import Calibration
from cellwear.models.network import NetworkModel
from cellwear.models.registry import load_model
from cellwear.models.serving import load_serving_network
from cellwear.operators.catalog import resolve_series, join_catalog, filter_by_series
from cellwear.operators.cycles import extract_cycles
from cellwear.operators.evaluation import evaluation_report
from cellwear.operators.features import build_scoring_features
from cellwear.operators.request_fields import request_fields
from cellwear.operators.requests import MIN_REQUEST_CYCLES
from cellwear.operators.sequences import sliding_sequences
from cellwear.runtime import checkpoint
from cellwear.schemas import CELL_KEY, CYCLE_KEY
from cellwear.settings import Settings
from cellwear.sources.tables import write_table

_BACKTEST_COLUMNS = (*CYCLE_KEY, "dataset", "chemistry", "rul")


def backtest_models(
    samples: DataFrame,
    trees_location: str,
    network_location: str,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return ``estimates``: both models' point-in-time predictions per cycle, with the true ``rul``.

    Also writes ``metrics``: errors and early-warning rate per model, dataset and chemistry, plus interval
    coverage for the network.
    """
    spark = samples.sparkSession
    tree_model = load_model(spark, trees_location)
    network = load_serving_network(spark, network_location)
    samples, cycles = _prepare_backtest_data(samples, catalog, settings)
    tree_predictions = tree_model.predict(
        build_scoring_features(cycles, settings.features)
    ).select(*CYCLE_KEY, "predicted_rul")
    joined_df = _backtest_network(network, cycles, samples, catalog, settings).join(
        tree_predictions, list(CYCLE_KEY), "left"
    )
    estimate_cols = aliased_columns(
        trees_rul="predicted_rul",
        network_rul="rul_cycles",
        network_std="rul_std",
        lower_bound="lower_bound",
        upper_bound="upper_bound",
        covered="lower_bound <= rul AND rul <= upper_bound",
    )
    version_cols = lit(tree_model.version).alias("trees_version"), lit(
        network.version
    ).alias("network_version")
    estimates = write_table(
        joined_df.select(*_BACKTEST_COLUMNS, *estimate_cols, *version_cols),
        f"{output_folder}/estimates",
    )
    write_table(
        _compute_backtest_metrics(estimates, settings), f"{output_folder}/metrics"
    )
    return estimates


def calibrate_deployed_network(
    samples: DataFrame,
    model_location: str,
    output_folder: str,
    catalog: DataFrame,
    settings: Settings = Settings(),
) -> str:
    """Calibrate a network on end-of-life primary cells and return the folder holding the network and its calibration.

    In addition to that ``model`` folder, writes the backtest ``estimates`` and their ``coverage`` per confidence
    level and dataset. Use cells that the network was not trained on.
    """
    spark = samples.sparkSession
    model_folder = f"{output_folder}/model"
    network = load_serving_network(spark, model_location)
    samples, cycles = _prepare_backtest_data(samples, catalog, settings)
    estimates = write_table(
        _backtest_network(network, cycles, samples, catalog, settings),
        f"{output_folder}/estimates",
    )
    network.save(spark, model_folder)
    calibration = Calibration.fit(
        estimates.filter("dataset = 'primary'"), network, model_folder
    )
    write_table(
        calibration.coverage(estimates, by="dataset"), f"{output_folder}/coverage"
    )
    return model_folder


def _prepare_backtest_data(
    samples: DataFrame, catalog: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the samples of the configured series and their labelled cycles, with no minimum cycle count per cell."""
    samples = filter_by_series(samples, resolve_series(catalog, settings.series))
    cycles = extract_cycles(samples, catalog, replace(settings.ingest, min_cycles=0))
    return samples, checkpoint(cycles.filter("rul IS NOT NULL"))


def _backtest_network(
    network: NetworkModel,
    cycles: DataFrame,
    samples: DataFrame,
    catalog: DataFrame,
    settings: Settings,
) -> DataFrame:
    request_df = checkpoint(
        join_catalog(
            request_fields(cycles, samples, settings.features),
            catalog,
            "dataset",
            "chemistry",
        )
    )
    length = max(network.sequence_length, MIN_REQUEST_CYCLES)
    sequences = sliding_sequences(
        request_df, network.inputs, length, min_length=MIN_REQUEST_CYCLES
    )
    valid_sequences = sequences.filter(
        f"forall(flatten(sequence), value -> {all_finite('value')})"
    ).select(*_BACKTEST_COLUMNS, "sequence")
    intervals = network.sequence_intervals(valid_sequences, settings.intervals)
    return intervals.selectExpr(
        *_BACKTEST_COLUMNS,
        "rul_mean AS rul_cycles",
        "rul_std",
        "lower_bound",
        "upper_bound",
    )


def _compute_backtest_metrics(estimates: DataFrame, settings: Settings) -> DataFrame:
    unpivot_expr = """stack(2, 'trees', trees_version, trees_rul, double(NULL), double(NULL),
                            'network', network_version, network_rul, lower_bound, upper_bound)
                   AS (model, model_version, y_pred, lower_bound, upper_bound)"""
    prediction_log = estimates.selectExpr(*_BACKTEST_COLUMNS, unpivot_expr).select(
        "*",
        *aliased_columns(
            eval_set="struct(model, dataset, chemistry)", y_true="double(rul)"
        ),
    )
    return (
        evaluation_report(prediction_log, CELL_KEY, settings.evaluation)
        .select("eval_set.*", "*")
        .drop("eval_set")
    )
