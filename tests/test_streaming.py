"""Streams give the batch result whatever the arrival order, the batching and the stops in between."""

import os
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellwear import schemas
from cellwear.settings import IngestSettings, Settings, StreamSettings
from cellwear.sources.batches import AppendTable
from cellwear.sources.tables import load_stream, read_stream, table_path
from cellwear.streaming.cycles import (
    follow_cycle_summary,
    run_end_of_life_stream,
    run_workbook_stream,
)
from cellwear.streaming.features import follow_latest_features
from cellwear.streaming.monitoring import follow_daily_errors
from cellwear.streaming.requests import follow_latest_estimates, follow_requests
from tests.spreadsheets import make_discharge_workbook
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    run_sql_definition,
    collect_column,
    make_request_body,
    sample,
    write_rows,
)


@pytest.fixture
def crash_once(monkeypatch):
    """Runs a job that dies right after its first write, before Spark has recorded the batch as done."""
    append = AppendTable.append

    def append_and_die(*arguments):
        append(*arguments)
        raise InterruptedError("made-up crash")

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(AppendTable, "append", append_and_die)
            job()

    return run


@pytest.mark.parametrize(
    ("follow", "table", "definition"),
    [
        (follow_cycle_summary, "cell_samples", "cycle_summary"),
        (follow_latest_features, "stored_cycles", "latest_features"),
        (follow_daily_errors, "prediction_log", "daily_model_errors"),
    ],
)
def test_shuffled_rows_and_a_crash_change_nothing(
    spark, tiny_dir, tmp_path, crash_once, follow, table, definition
):
    rows = pq.read_table(table_path(tiny_dir, table))
    parts = np.array_split(np.random.default_rng(4).permutation(len(rows)), 3)
    inbox = tmp_path / f"{table}.parquet"
    inbox.mkdir()

    def job():
        return follow(
            load_stream(spark, tmp_path, table, StreamSettings(max_batch_bytes=1)),
            str(tmp_path / "out"),
        )

    pq.write_table(rows.take(parts[0]), inbox / "0.parquet")
    job()
    for number in (1, 2):
        pq.write_table(rows.take(parts[number]), inbox / f"{number}.parquet")
    crash_once(job)

    assert_same_rows(job(), run_sql_definition(definition, tiny_dir))


def test_alarms_are_withdrawn_moved_and_deleted_as_samples_arrive(
    spark, catalog, tmp_path, crash_once
):
    def job():
        samples = read_stream(spark, str(tmp_path / "inbox"), schemas.CELL_SAMPLES)
        cells = run_end_of_life_stream(samples, str(tmp_path / "out"), catalog)
        return dict(cells.select("cell_id", "eol_cycle").collect())

    first = [
        sample(5, 0.4, cell_id="half"),
        sample(9, 0.8, cell_id="worn"),
        sample(1, cell_id="faulty"),
    ]
    write_rows(tmp_path / "inbox/0.parquet", first, schemas.CELL_SAMPLES)
    assert job() == {"half": 5, "worn": 9, "faulty": None}

    late = [
        sample(5, 1.0, cell_id="half"),
        sample(7, 0.8, cell_id="worn"),
        sample(1, 5.0, cell_id="faulty"),
    ]
    write_rows(tmp_path / "inbox/1.parquet", late, schemas.CELL_SAMPLES)
    crash_once(job)
    assert job() == {"half": None, "worn": 7}


def test_a_later_workbook_overturns_labels_and_a_bad_one_is_recorded(
    spark, catalog, tmp_path, crash_once
):
    def job():
        files = read_stream(spark, str(tmp_path / "inbox"), schemas.WORKBOOKS)
        return run_workbook_stream(
            files,
            str(tmp_path / "out"),
            catalog,
            Settings(ingest=IngestSettings(min_cycles=2)),
        )

    first = [("A/c/1.xlsx", NEW_YEAR, make_discharge_workbook({1: 1.0, 2: 0.5}))]
    write_rows(tmp_path / "inbox/0.parquet", first, schemas.WORKBOOKS)
    assert collect_column(job(), "rul") == [1, 0]

    late = [
        ("A/c/2.xlsx", NEW_YEAR, make_discharge_workbook({2: 1.0, 4: 0.8})),
        ("A/c/3.xlsx", NEW_YEAR, b""),
    ]
    write_rows(tmp_path / "inbox/1.parquet", late, schemas.WORKBOOKS)
    crash_once(job)

    assert collect_column(job(), "rul") == [3, 2, 0]
    assert spark.read.parquet(str(tmp_path / "out/samples")).count() == 4
    assert [
        row.path
        for row in spark.read.parquet(str(tmp_path / "out/rejected_files")).collect()
    ] == ["A/c/3.xlsx"]


def test_requests_count_once_however_late_and_often_they_come(
    spark, tiny_dir, tmp_path, crash_once
):
    def job(follow):
        requests = read_stream(spark, str(tmp_path / "inbox"), schemas.PREDICT_REQUESTS)
        return follow(
            requests,
            table_path(tiny_dir, "network_weights"),
            str(tmp_path / follow.__name__),
        )

    newest = (1, NEW_YEAR + timedelta(days=9), make_request_body())
    broken = (2, NEW_YEAR, "{")
    write_rows(
        tmp_path / "inbox/0.parquet", [newest, newest, broken], schemas.PREDICT_REQUESTS
    )
    job(follow_requests)
    [before] = job(follow_latest_estimates).collect()

    older = (3, NEW_YEAR, make_request_body().replace("0.9", "0.85"))
    write_rows(
        tmp_path / "inbox/1.parquet", [newest, broken, older], schemas.PREDICT_REQUESTS
    )
    crash_once(lambda: job(follow_requests))
    crash_once(lambda: job(follow_latest_estimates))

    assert collect_column(job(follow_requests), "reasons", ["request_id"]) == [
        "",
        "malformed",
        "",
    ]
    [after] = job(follow_latest_estimates).collect()
    assert after.asDict() == before.asDict() | {"n_requests": 2}


@pytest.mark.parametrize(
    ("interval", "expected"), [("1 day", [1, 2, 3]), ("1 millisecond", [1, 1, 2, 3])]
)
def test_ids_are_forgotten_after_their_interval_and_no_late_request_is_lost(
    spark, tiny_dir, tmp_path, session_options, interval, expected
):
    limits = StreamSettings(max_batch_bytes=1, remember_ids_for=interval)
    for place, number in enumerate([1, 2, 3, 1]):
        request = (number, NEW_YEAR - timedelta(days=400 * number), make_request_body())
        path = write_rows(
            tmp_path / f"inbox/{place}.parquet",
            [request, request],
            schemas.PREDICT_REQUESTS,
        )
        os.utime(path, (NEW_YEAR.timestamp() + place,) * 2)
    requests = read_stream(
        spark, str(tmp_path / "inbox"), schemas.PREDICT_REQUESTS, limits
    )
    model = table_path(tiny_dir, "network_weights")

    with session_options({"spark.sql.shuffle.partitions": "1"}):
        answered = follow_requests(
            requests, model, str(tmp_path / "out"), Settings(streams=limits)
        )

    assert collect_column(answered, "request_id", ["request_id"]) == expected
    assert len(list((tmp_path / "out/responses").glob("batch=*"))) == 4


def test_daily_errors_are_the_same_when_ids_expire_later_than_any_repeat(
    spark, tiny_dir, tmp_path
):
    limits = StreamSettings(remember_ids_for="1 day")

    errors = follow_daily_errors(
        load_stream(spark, tiny_dir, "prediction_log"), str(tmp_path), limits=limits
    )

    assert_same_rows(errors, run_sql_definition("daily_model_errors", tiny_dir))
