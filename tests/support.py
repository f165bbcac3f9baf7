"""Test data builders and table comparison helpers."""

import json
from datetime import UTC, datetime

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwear import schemas
from cellwear.queries.definitions import load_sql_definition

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def sample(cycle, capacity=1.0, **overrides):
    """Return a discharge sample for cell A/c1, with optional column overrides."""
    defaults = {
        "file_id": 1,
        "row_seq": cycle or 0,
        "series": "A",
        "cell_id": "c1",
        "delivered_at": NEW_YEAR,
        "cycle_index": cycle,
        "current_a": -1.0,
        "voltage_v": 3.7,
        "discharge_capacity_ah": capacity,
        "temperature_c": 25.0,
    }
    return defaults | overrides


def make_samples_df(spark, rows):
    return make_df(spark, rows, schemas.CELL_SAMPLES)


def make_cell_cycles(cell_id, n_cycles, series="A", labelled=True):
    """Return cycle rows for a cell whose state of health declines linearly to just below 0.8."""
    return [
        {
            "series": series,
            "cell_id": cell_id,
            "cycle_index": cycle,
            "soh": 1 - 0.201 * cycle / n_cycles,
            "discharge_capacity": 1.1 * (1 - 0.201 * cycle / n_cycles),
            "temp_mean": 25.0 if cycle % 7 else None,
            "rul": n_cycles - cycle if labelled else None,
        }
        for cycle in range(1, n_cycles + 1)
    ]


def make_cycles_df(spark, rows):
    return make_df(spark, rows, schemas.CYCLES)


def make_request_cycle(cycle_number, **overrides):
    return (
        dict(
            zip(
                schemas.REQUEST_FIELDS,
                (cycle_number, 1.0, 0.9, 0.1, 3.3, 3.78, 2.2, 5.5, 25.0),
            )
        )
        | overrides
    )


def make_request_body(**overrides):
    """Return a JSON request body with valid defaults and optional field overrides."""
    return json.dumps(
        {
            "cell_id": "c1",
            "sequence": [
                make_request_cycle(cycle_number) for cycle_number in range(10)
            ],
        }
        | overrides
    )


def collect_column(df, column, order_by=schemas.CYCLE_KEY):
    """Collect one column as a list, sorted by the ``order_by`` columns."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in order_by])[column]
        .to_pylist()
    )


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_definition(name, data_dir):
    """Run the named SQL definition in DuckDB against ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def select_columns(rows, *columns):
    """Return dicts containing only the given columns, filling missing ones with None."""
    return [{column: row.get(column) for column in columns} for row in rows]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, list):
        assert set(actual.column_names) == {
            column for row in expected for column in row
        }
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = sorted(
        (field for field in actual.schema if not pa.types.is_nested(field.type)),
        key=_is_double,
    )
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    for column, left, right in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        _assert_same_values(
            column, left.combine_chunks(), right.combine_chunks(), tolerance
        )


def _is_double(field_or_array):
    return pa.types.is_floating(field_or_array.type)


def _assert_same_values(column, left, right, tolerance):
    assert left.is_null().equals(right.is_null()), f"nulls differ in {column}"
    if pa.types.is_list(left.type):
        assert left.value_lengths().equals(
            right.value_lengths()
        ), f"lengths differ in {column}"
        _assert_same_values(column, left.flatten(), right.flatten(), tolerance)
    elif _is_double(left):
        assert _is_double(right), f"types differ in {column}"
        values = (array.to_numpy(zero_copy_only=False) for array in (left, right))
        np.testing.assert_allclose(*values, rtol=1e-12, atol=tolerance, err_msg=column)
    else:
        assert left.equals(right), f"{column} differs: {left.diff(right)[:500]}"
