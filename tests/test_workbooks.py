"""Tests for workbook discovery, decoding and ingestion. All files, including the corrupt ones, are synthetic."""

import json
import uuid

import numpy as np
import pytest

from cellwear import schemas
from cellwear.operators.cycles import extract_cycles
from cellwear.operators.features import feature_matrix
from cellwear.plans import ingestion
from cellwear.queries import ingestion as queries
from cellwear.queries.streams import stream_workbook_ingest
from cellwear.runtime import checkpoint
from cellwear.settings import IngestSettings, Settings
from cellwear.sources import folder_tree, session_tree, storage, workbooks
from cellwear.sources.tables import load_table
from cellwear.sources.workbooks import HEADERS, read_data_sheet
from tests.spreadsheets import HEADER, make_fading_workbook, make_workbook, write_tree
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    collect_column,
    read_stored_rows,
    make_df,
)


def collect_decoded_samples(spark, content):
    files_df = workbooks.select_workbooks(
        make_df(spark, [("A/c/f.xlsx", NEW_YEAR, content)], schemas.WORKBOOKS), ["A"]
    )
    return (
        workbooks.select_samples(workbooks.decode_workbooks(files_df))
        .drop(*schemas.FILE_KEY)
        .collect()
    )


@pytest.mark.parametrize("inline", [False, True])
@pytest.mark.parametrize("addresses", [False, True])
def test_samples_round_trip_through_workbook(spark, tiny_dir, inline, addresses):
    sample_rows = read_stored_rows(tiny_dir, "cell_samples")
    readings = [
        [
            None if row[name] != row[name] else row[name]
            for name in schemas.READING.names
        ]
        for row in sample_rows
    ]
    content = make_workbook(
        {"Data": [list(HEADERS)[::-1], *(row[::-1] for row in readings)]},
        inline,
        addresses,
    )

    assert collect_decoded_samples(spark, content) == [
        (row_number, *row) for row_number, row in enumerate(readings, start=2)
    ]


def test_only_numbers_and_numeric_strings_are_parsed(spark):
    header = ["Remark", "Cycle_Index", "Voltage(V)", "Voltage(V)", "current(a)"]
    rows = [
        [None, 1.0, "3.5", 9, 9],
        [],
        [None, None],
        [None, 1.5, "24,5"],
        [None, "2", "#N/A"],
        ["door opened"],
        [None, True, "NaN"],
        [None, 1e30, "1e-3"],
        [None, "1_0", "1e999"],
        header,
    ]

    samples = collect_decoded_samples(spark, make_workbook({"Data": [header, *rows]}))

    assert [
        (row_number, cycle, current, voltage)
        for row_number, cycle, _, _, current, voltage, *_ in samples
    ] == [
        (2, 1, None, 3.5),
        (5, None, None, None),
        (6, 2, None, None),
        (7, None, None, None),
        (8, None, None, None),
        (9, None, None, 0.001),
        (10, None, None, None),
        (11, None, None, None),
    ]


DATA_SHEET_ROWS = [HEADER, [1, -1.0, 3.7, 1.0], [2, -1.0, 3.7, 1.0]]


@pytest.mark.parametrize(
    ("content", "outcome"),
    [
        (
            make_workbook(
                {
                    "Global_Info": [["x"]],
                    "info & data": DATA_SHEET_ROWS,
                    "More": [HEADER],
                }
            ),
            ("ok", "info & data", 2),
        ),
        (
            make_workbook(
                {"Data": DATA_SHEET_ROWS, "Preview": DATA_SHEET_ROWS}, tear="Preview"
            ),
            ("ok", "Data", 2),
        ),
        (make_workbook({"Data": [HEADER]}), ("ok", "Data", 0)),
        (make_workbook({"Info": DATA_SHEET_ROWS}), ("no_data_sheet", None, 0)),
        (make_workbook({"Data": [["Cycle"], [1]]}), ("no_cycle_index", "Data", 0)),
        (
            make_workbook({"Data": [[], *DATA_SHEET_ROWS]}),
            ("no_cycle_index", "Data", 0),
        ),
        (
            make_workbook({"Data": [["Cycle"], [1], [2]]}, tear="Data"),
            ("unreadable", None, 0),
        ),
        (
            make_workbook({"Data": DATA_SHEET_ROWS}, tear="Data"),
            ("unreadable", None, 0),
        ),
        (make_workbook({"Data": DATA_SHEET_ROWS})[:-40], ("unreadable", None, 0)),
        (b"\xd0\xcf\x11\xe0 legacy format", ("unreadable", None, 0)),
        (b"", ("unreadable", None, 0)),
    ],
    ids=lambda value: value[0] if isinstance(value, tuple) else "",
)
def test_read_data_sheet_returns_expected_status(content, outcome):
    status, sheet, samples = read_data_sheet(content)

    assert (status, sheet, len(samples)) == outcome


def test_first_sheet_option_selects_first_sheet():
    assert read_data_sheet(
        make_workbook({"Info": DATA_SHEET_ROWS, "Data": [HEADER]}), first_sheet=True
    )[:2] == ("ok", "Info")


def test_single_byte_corruption_never_raises_or_alters_samples():
    content = make_fading_workbook(1, 20)
    original_result = read_data_sheet(content)
    rng = np.random.default_rng(2)
    for offset in range(len(content)):
        corrupted = bytearray(content)
        corrupted[offset] ^= int(rng.integers(1, 256))
        assert read_data_sheet(bytes(corrupted)) in (
            original_result,
            ("unreadable", None, []),
        )


@pytest.fixture(params=["plain path", "mount of the session"])
def address(request, spark, tmp_path, monkeypatch):
    """Return a function mapping a path under tmp_path to itself or to a ViewFS URI only the session config resolves."""
    if request.param == "plain path":
        return str
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./bench", tmp_path.as_uri()
    )
    monkeypatch.setattr(session_tree, "PAGE_FILES", 4)
    return lambda path: path.replace(str(tmp_path), f"viewfs://{mount_table}/bench")


def test_ingestion_handles_unusual_file_names(spark, catalog, tmp_path, address):
    input_dir = write_tree(
        tmp_path / "raw",
        {
            "A/Zelle ü 1/_rerun.xlsx": make_fading_workbook(1, 20),
            "A/Zelle ü 1/.autosave.xlsx": make_fading_workbook(21, 40),
            "A/Zelle ü 1/run [copy 5%].xlsx": make_fading_workbook(41, 60),
            "A/Zelle ü 1/misnamed.xls": make_fading_workbook(55, 90),
            "A/Zelle ü 1/~$lock.xlsx": b"locked",
            "A/Zelle ü 1/UPPER.XLSX": make_fading_workbook(0, 0),
            "A/Zelle ü 1/old/too_deep.xlsx": make_fading_workbook(0, 0),
            "A/too_high.xlsx": make_fading_workbook(0, 0),
            "B/short/run.xlsx": make_fading_workbook(5, 20),
            "unlisted/c/run.xlsx": make_fading_workbook(1, 90),
        },
    )

    cycles_df = ingestion.ingest_workbooks(
        spark, address(input_dir), str(tmp_path / "out"), catalog
    )

    assert collect_column(cycles_df, "rul") == list(range(73, -1, -1))
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_files"))
    assert [(row.path, row.reason) for row in rejected_df.collect()] == [
        ("A/Zelle ü 1/~$lock.xlsx", "unreadable")
    ]
    assert json.loads((tmp_path / "out/ingest_report.json").read_text()) == {
        "written": {"A": {"n_rows": 74, "n_cells": 1, "n_worn_out": 1}},
        "untouched": ["B", "X", "Y"],
    }


def test_file_deleted_after_listing_is_recorded_as_rejected(
    spark, catalog, tmp_path, monkeypatch, address
):
    input_dir = address(
        write_tree(
            tmp_path / "raw ü 100%",
            {"A/c/a.xlsx": make_fading_workbook(1, 80), "A/c/~$a.xlsx": b"lock"},
        )
    )
    listing_df = checkpoint(folder_tree.list_files(spark, input_dir, ["A"]))
    monkeypatch.setattr(folder_tree, "list_files", lambda *_: listing_df)
    (tmp_path / "raw ü 100%/A/c/~$a.xlsx").unlink()

    assert (
        ingestion.ingest_workbooks(
            spark, input_dir, str(tmp_path / "out"), catalog
        ).count()
        == 74
    )

    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_files"))
    assert [(row.path, row.reason) for row in rejected_df.collect()] == [
        ("A/c/~$a.xlsx", "cannot_open")
    ]


def test_missing_root_raises_and_unqualified_path_uses_default_filesystem(
    spark, catalog, tmp_path
):
    missing_dir = str(tmp_path / "absent")
    with pytest.raises(FileNotFoundError, match="no folder at"):
        ingestion.ingest_workbooks(spark, missing_dir, str(tmp_path / "out"), catalog)
    assert storage.qualify_path(spark, missing_dir) == f"file://{missing_dir}"
    with pytest.raises(FileNotFoundError, match="sees no folder"):
        folder_tree.open_filesystem(storage.qualify_path(spark, missing_dir))


def test_empty_result_preserves_stored_cycles_but_clears_old_rejections(
    spark, catalog, tmp_path
):
    output_dir = str(tmp_path / "out")
    first_input_dir = write_tree(
        tmp_path / "first",
        {"A/c/a.xlsx": make_fading_workbook(1, 80), "A/c/b.xlsx": b""},
    )
    before = ingestion.ingest_workbooks(
        spark, first_input_dir, output_dir, catalog
    ).toArrow()

    second_input_dir = write_tree(
        tmp_path / "second", {"A/c/a.xlsx": make_fading_workbook(1, 10)}
    )

    assert_same_rows(
        ingestion.ingest_workbooks(spark, second_input_dir, output_dir, catalog), before
    )
    assert spark.read.parquet(f"{output_dir}/rejected_files").count() == 0


def test_series_without_nominal_capacity_raises(spark, catalog, tmp_path):
    with pytest.raises(ValueError, match="no nominal capacity for series: Z"):
        ingestion.ingest_workbooks(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            catalog,
            Settings(series=("A", "Z")),
        )


def test_pack_new_workbooks_appends_each_file_once(spark, tmp_path, address):
    packed_path = str(tmp_path / "workbooks.parquet")
    files = {"A/c/_a.xlsx": b"first", "A/c/empty.xlsx": b"", "B/d/b.xls": b"second"}
    for path, content in files.items():
        workbooks.pack_new_workbooks(
            spark,
            address(write_tree(tmp_path / "raw", {path: content})),
            packed_path,
            ["A", "B"],
        )

    stored_rows = workbooks.read_workbooks(spark, packed_path, ["A", "B"]).collect()

    assert sorted((row.path, row.content) for row in stored_rows) == sorted(
        files.items()
    )


def test_workbook_queries_return_consistent_results(spark, small_dir):
    file_status_df = queries.skip_bad_files(spark, small_dir)
    samples_df = queries.scan_workbooks(spark, small_dir)
    cycles_df = extract_cycles(
        samples_df, load_table(spark, small_dir, "cell_series"), IngestSettings()
    )

    assert file_status_df.count() == queries.discover_files(spark, small_dir).count()
    row_counts_df = (
        samples_df.groupBy(*schemas.FILE_KEY)
        .count()
        .withColumnRenamed("count", "n_rows")
    )
    assert_same_rows(
        file_status_df.filter("n_rows > 0").select(*row_counts_df.columns),
        row_counts_df,
    )
    assert_same_rows(queries.ingest_workbooks(spark, small_dir), cycles_df)
    assert_same_rows(stream_workbook_ingest(spark, small_dir), cycles_df)
    assert_same_rows(
        queries.workbooks_to_features(spark, small_dir), feature_matrix(cycles_df)
    )
