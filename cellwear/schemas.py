"""Key columns and schemas for the input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Cell IDs are not unique across series, so every key includes the series.
CELL_KEY = ("series", "cell_id")
CYCLE_KEY = (*CELL_KEY, "cycle_index")
FILE_KEY = (*CELL_KEY, "file_name")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_double_schema(*names: str) -> StructType:
    """Build a schema with a DoubleType column for each name."""
    return build_schema(**dict.fromkeys(names, DOUBLE))


MEASUREMENTS = (
    "step_time",
    "current_a",
    "voltage_v",
    "charge_capacity_ah",
    "discharge_capacity_ah",
    "temperature_c",
)
DISCHARGE_STATISTICS = (
    "discharge_capacity",
    "voltage_mean",
    "voltage_min",
    "voltage_max",
    "temp_mean",
    "temp_max",
)
# Per-cycle fields of a prediction request, in the order the serving network expects.
REQUEST_FIELDS = (
    "cycle_index",
    "discharge_capacity",
    "soh",
    "internal_resistance_proxy",
    "ica_peak1_height",
    "ica_peak1_position",
    "ica_peak2_height",
    "dva_peak1_height",
    "temperature_mean",
)

READING = build_schema(
    build_schema(cycle_index=LONG, step_index=LONG), build_double_schema(*MEASUREMENTS)
)
WORKBOOK_SAMPLES = build_schema(
    build_schema(series=STRING, cell_id=STRING, file_name=STRING, row_seq=LONG), READING
)
CYCLES = build_schema(
    build_schema(series=STRING, cell_id=STRING, cycle_index=LONG),
    build_double_schema(*DISCHARGE_STATISTICS, "soh"),
    rul=LONG,
)

CELL_SERIES = build_schema(
    series=STRING, dataset=STRING, nominal_capacity_ah=DOUBLE, chemistry=STRING
)
CELL_SAMPLES = build_schema(
    build_schema(
        file_id=LONG,
        row_seq=LONG,
        series=STRING,
        cell_id=STRING,
        delivered_at=TIMESTAMP,
    ),
    READING,
)
WORKBOOKS = build_schema(path=STRING, modified_at=TIMESTAMP, content=BinaryType())
HOLDOUT_CELLS = build_schema(cell_id=STRING, held_for=STRING)
PREDICT_REQUESTS = build_schema(request_id=LONG, received_at=TIMESTAMP, body=STRING)
PREDICTION_LOG = build_schema(
    build_schema(
        prediction_id=LONG, logged_at=TIMESTAMP, model_version=STRING, eval_set=STRING
    ),
    build_schema(cell_id=STRING, cycle_index=LONG),
    build_double_schema(
        "y_true", "y_pred", "lower_bound", "upper_bound", "confidence_level"
    ),
)
DROPOUT_DRAWS = build_schema(
    draw_set_id=LONG,
    model_version=STRING,
    cell_id=STRING,
    cycle_index=LONG,
    y_true=DOUBLE,
    draws=ArrayType(DOUBLE),
)
TREE_NODES = build_schema(
    model_version=STRING,
    tree_no=LONG,
    node_no=LONG,
    feature=STRING,
    threshold=DOUBLE,
    left_no=LONG,
    right_no=LONG,
    missing_left=BOOLEAN,
    leaf_value=DOUBLE,
    cover=LONG,
)
NETWORK_WEIGHTS = build_schema(
    tensor_name=STRING,
    model_version=STRING,
    shape=ArrayType(LONG),
    weights=ArrayType(DOUBLE),
)

# Tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "cell_series": CELL_SERIES,
    "cell_samples": CELL_SAMPLES,
    "workbooks": WORKBOOKS,
    "stored_cycles": CYCLES,
    "holdout_cells": HOLDOUT_CELLS,
    "predict_requests": PREDICT_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "dropout_draws": DROPOUT_DRAWS,
    "tree_nodes": TREE_NODES,
    "network_weights": NETWORK_WEIGHTS,
}
