"""Load test-bench workbooks as a DataFrame of files and decode them into samples.

Workbooks come from a folder tree laid out as ``series/cell/file``, or from the same tree packed
into a Parquet table with one row per file, which avoids the small-files problem for large archives.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from cellwear import schemas
from cellwear.functions.expressions import all_finite, aliased_columns, parse_number
from cellwear.runtime import repartition_if_few_splits
from cellwear.schemas import FILE_KEY, LONG, STRING, build_schema
from cellwear.sources import folder_tree, xlsx
from cellwear.sources.tables import read_table

# Maps data sheet headers to sample column names.
HEADERS = {
    "Cycle_Index": "cycle_index",
    "Step_Index": "step_index",
    "Step_Time": "step_time",
    "Current(A)": "current_a",
    "Voltage(V)": "voltage_v",
    "Charge_Capacity(Ah)": "charge_capacity_ah",
    "Discharge_Capacity(Ah)": "discharge_capacity_ah",
    "Temperature (C)": "temperature_c",
}
# Sheets whose name contains this string hold test metadata rather than samples.
COVER_SHEET_MARKER = "Info"

REJECTIONS_SCHEMA = build_schema(series=STRING, path=STRING, reason=STRING)

_FILE_KEY_SCHEMA = build_schema(**dict.fromkeys(FILE_KEY, STRING))
_OUTCOME_SCHEMA = build_schema(status=STRING, data_sheet=STRING, n_rows=LONG)
_DECODED_SCHEMA = build_schema(
    _FILE_KEY_SCHEMA,
    build_schema(row_seq=LONG, **dict.fromkeys(HEADERS.values(), STRING)),
    _OUTCOME_SCHEMA,
)
_BATCH_ROWS = 20_000


def is_packed(location: str) -> bool:
    """Return whether a location refers to a packed table rather than a folder tree."""
    return location.rstrip("/").endswith(".parquet")


def select_workbooks(files: DataFrame, series: Sequence[str]) -> DataFrame:
    """Filter to Excel files directly in a cell folder of the given series, parsing ``FILE_KEY`` from the path."""
    key_columns = aliased_columns(
        **{
            name: f"get(split(path, '/'), {level})"
            for level, name in enumerate(FILE_KEY)
        }
    )
    return (
        files.where(
            "size(split(path, '/')) = 3 AND (endswith(path, '.xlsx') OR endswith(path, '.xls'))"
        )
        .select(*key_columns, "*")
        .where(col("series").isin(list(series)))
    )


def list_workbooks(
    spark: SparkSession, location: str, series: Sequence[str]
) -> DataFrame:
    """Return one row per workbook, with ``modified_at`` and ``size_bytes`` but without its content."""
    if is_packed(location):
        packed_df = read_table(spark, location, schemas.WORKBOOKS)
        files = packed_df.selectExpr(
            "path", "modified_at", "bigint(length(content)) AS size_bytes"
        )
    else:
        files = folder_tree.list_files(spark, location, series)
    return select_workbooks(files, series)


def read_workbooks(
    spark: SparkSession, location: str, series: Sequence[str]
) -> DataFrame:
    """Return one row per workbook, with its bytes in ``content``."""
    if is_packed(location):
        return repartition_if_few_splits(
            select_workbooks(read_table(spark, location, schemas.WORKBOOKS), series)
        )
    return folder_tree.with_content(list_workbooks(spark, location, series), location)


def pack_new_workbooks(
    spark: SparkSession, root: str, packed_path: str, series: Sequence[str]
) -> None:
    """Append new workbooks from a folder tree to a packed table, which can serve as a streaming source.

    Files that cannot be opened are retried on the next run.
    """
    packed_df = read_table(spark, packed_path, schemas.WORKBOOKS, missing_ok=True)
    new_files = list_workbooks(spark, root, series).join(packed_df, "path", "left_anti")
    readable_files = folder_tree.with_content(new_files, root).where(
        "content IS NOT NULL"
    )
    readable_files.select(*schemas.WORKBOOKS.names).write.mode("append").parquet(
        packed_path
    )


def decode_workbooks(files: DataFrame, first_sheet: bool = False) -> DataFrame:
    """Decode each file once, producing its sample rows and one outcome row.

    Use ``select_samples`` and ``select_outcomes`` to separate them. Data is read from the first sheet
    that is not a cover sheet, or from the very first sheet if ``first_sheet`` is set.
    """
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)
    null_sample = (None,) * (1 + len(HEADERS))
    null_outcome = (None,) * len(_OUTCOME_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            file_keys = zip(*(batch[column].to_pylist() for column in FILE_KEY))
            for file_key, content in zip(file_keys, batch["content"]):
                status, sheet, samples = read_data_sheet(content.as_py(), first_sheet)
                rows.append(file_key + null_sample + (status, sheet, len(samples)))
                rows += [file_key + sample + null_outcome for sample in samples]
                if len(rows) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    # Non-numeric and non-finite values become null, as do fractional values in index columns.
    parse_exprs = {name: parse_number(name) for name in HEADERS.values()}
    clean_exprs = {
        name: f"IF({name} % 1 = 0, try_cast({name} AS bigint), NULL)"
        for name in ("cycle_index", "step_index")
    }
    clean_exprs |= {
        name: f"IF({all_finite(name)}, {name}, NULL)" for name in schemas.MEASUREMENTS
    }
    raw_df = files.select(*FILE_KEY, "content").mapInArrow(decode, _DECODED_SCHEMA)
    other_cols = [*FILE_KEY, "row_seq", *_OUTCOME_SCHEMA.names]
    return raw_df.select(*other_cols, *aliased_columns(**parse_exprs)).select(
        *other_cols, *aliased_columns(**clean_exprs)
    )


def select_samples(decoded_df: DataFrame) -> DataFrame:
    """Select the sample rows from decoded workbooks."""
    return decoded_df.where("status IS NULL").selectExpr(
        *schemas.WORKBOOK_SAMPLES.names
    )


def select_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Select the status, data sheet and row count of each decoded workbook."""
    return decoded_df.where("status IS NOT NULL").selectExpr(
        *FILE_KEY, *_OUTCOME_SCHEMA.names
    )


def select_rejections(outcomes: DataFrame) -> DataFrame:
    """Select the path and rejection reason of each rejected file."""
    path_expr = f"concat_ws('/', {', '.join(FILE_KEY)})"
    return outcomes.where("status != 'ok'").select(
        "series", *aliased_columns(path=path_expr, reason="status")
    )


def read_data_sheet(
    content: bytes | None, first_sheet: bool = False
) -> tuple[str, str | None, list[tuple]]:
    """Return a file's status, data sheet name and rows, each with its row number and raw values for ``HEADERS``.

    No rows are returned if the file is corrupt or its ``content`` could not be read.
    """
    if content is None:
        return "cannot_open", None, []
    try:
        workbook = xlsx.Workbook(content)
        sheet = next(
            (
                name
                for name in workbook.sheets
                if first_sheet or COVER_SHEET_MARKER not in name
            ),
            None,
        )
        if sheet is None:
            return "no_data_sheet", None, []
        columns, rows = dict.fromkeys(HEADERS), []
        for row_number, cell_values in workbook.rows(sheet):
            if row_number == 1:
                first_column_by_header = {
                    text: column for column, text in reversed(cell_values.items())
                }
                columns = {
                    header: first_column_by_header.get(header) for header in HEADERS
                }
            else:
                rows.append((row_number, *map(cell_values.get, columns.values())))
    except xlsx.CORRUPT_FILE_ERRORS:
        return "unreadable", None, []
    return (
        ("ok", sheet, rows) if columns["Cycle_Index"] else ("no_cycle_index", sheet, [])
    )
