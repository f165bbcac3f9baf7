"""Tests for table storage: series partition overwrites, upserts and incremental loads."""

import io
import json
import re
import shutil
from contextlib import redirect_stdout, suppress
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from cellwear import schemas
from cellwear.operators.features import feature_matrix
from cellwear.operators.ordered import MAX_GROUP_ROWS_OPTION
from cellwear.plans.incremental import (
    IncrementalCycleTable,
    IncrementalFeatureTable,
    iter_quarterly_batches,
)
from cellwear.settings import IngestSettings
from cellwear.sources import storage
from cellwear.sources.batches import (
    BUCKETS_OPTION,
    AppendTable,
    CompactedTable,
    KeyedTable,
)
from cellwear.sources.tables import read_datasets, read_table, replace_series
from tests.support import (
    assert_same_rows,
    collect_column,
    make_cycles_df,
    make_cell_cycles,
    sample,
    make_samples_df,
    make_df,
    write_rows,
)

NAME_VALUE_SCHEMA = "name string, value bigint"


def test_series_partitions_preserve_names_and_are_replaced_independently(
    spark, tmp_path
):
    names = ["007", "a", "A", "ü /=%41:+"]
    schema = "series string, value bigint"
    replace_series(make_df(spark, [(name, 1) for name in names], schema), str(tmp_path))

    stored_df = replace_series(make_df(spark, [("a", 2)], schema), str(tmp_path))
    assert dict(stored_df.collect()) == dict.fromkeys(names, 1) | {"a": 2}

    stored_df = replace_series(
        make_df(spark, [("A", 3)], schema),
        str(tmp_path),
        processed=["A", names[-1], "absent"],
    )
    assert dict(stored_df.collect()) == {"007": 1, "a": 2, "A": 3}


@pytest.mark.parametrize("steps", range(7))
def test_series_replacement_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, steps
):
    def replace_with(values, processed=()):
        return replace_series(
            make_df(spark, list(values.items()), schema), str(tmp_path), processed
        )

    def with_step_limit(operation):
        def wrapper(*args):
            if next(remaining_steps, None) is None:
                raise InterruptedError
            operation(*args)

        return wrapper

    schema = StructType.fromDDL("series string, value bigint")
    remaining_steps = iter(range(steps))
    before = {"changed": 1, "emptied": 1, "kept": 1}
    replace_with(before)
    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(storage, "write_json", with_step_limit(storage.write_json))
        patch.setattr(storage, "move", with_step_limit(storage.move))
        replace_with({"changed": 2, "added": 2}, ["emptied"])

    expected = {"changed": 2, "added": 2, "kept": 1} if steps else before
    assert sorted(read_table(spark, str(tmp_path), schema).collect()) == sorted(
        expected.items()
    )
    replace_with({"later": 3})
    parquet_df = spark.read.parquet(str(tmp_path)).select(*schema.names)
    assert sorted(parquet_df.collect()) == sorted((expected | {"later": 3}).items())


def test_table_can_be_overwritten_from_itself_and_retains_old_partitions(
    spark, tmp_path
):
    stored_df = replace_series(
        make_df(spark, [("A", 1)], "series string, value bigint"), str(tmp_path)
    )

    assert replace_series(
        stored_df.selectExpr("series", "value + 1 AS value"), str(tmp_path)
    ).collect() == [("A", 2)]
    assert spark.read.parquet(f"{tmp_path}/_commits/*/old/series=A").collect() == [(1,)]


def test_read_datasets_unions_by_name_and_skips_missing_roots(spark, tmp_path):
    roots = {
        "primary": write_rows(
            tmp_path / "p.parquet", [("a", 1)], StructType.fromDDL(NAME_VALUE_SCHEMA)
        ),
        "external": write_rows(
            tmp_path / "e.parquet",
            [(None, "b")],
            StructType.fromDDL("value bigint, name string"),
        ),
        "absent": str(tmp_path / "nothing"),
    }

    union_df = read_datasets(spark, roots, StructType.fromDDL(NAME_VALUE_SCHEMA))

    assert sorted(union_df.collect()) == [("external", "b", None), ("primary", "a", 1)]


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "deep/pointer.json")
    assert storage.read_json(spark, path) is None
    for document in ({"version": "a much longer first value"}, {"version": "ü"}):
        storage.write_json(spark, path, document)
        assert storage.read_json(spark, path) == document


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, snapshot_every):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(NAME_VALUE_SCHEMA),
        ["name"],
        snapshot_every=snapshot_every,
    )
    batches = [
        ({"a": 1, "b": 1, "c": 1}, ""),
        ({"a": None}, "ab"),
        ({}, "c"),
        ({"b": 4, "d": 4}, ""),
        ({"c": 5}, "d"),
    ]
    expected = {}
    assert table.read().count() == 0
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        expected = {
            name: value for name, value in expected.items() if name not in deleted_keys
        } | upserts
        deleted_keys_df = (
            make_df(spark, list(zip(deleted_keys)), "name string")
            if deleted_keys
            else None
        )
        table.upsert(
            batch_id,
            make_df(spark, list(upserts.items()), NAME_VALUE_SCHEMA),
            deleted_keys_df,
        )
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_single_key_lookup_and_compaction_use_one_bucket(
    spark, session_options, tmp_path
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(NAME_VALUE_SCHEMA),
            ["name"],
            snapshot_every=2,
        )

    def get_input_buckets(df):
        return {path.split("/")[-2] for path in df.inputFiles()}

    open_table().upsert(
        0, make_df(spark, [(str(i), 0) for i in range(100)], NAME_VALUE_SCHEMA)
    )
    with session_options({BUCKETS_OPTION: "3"}):
        open_table().upsert(1, make_df(spark, [("7", 1)], NAME_VALUE_SCHEMA))

    single_key_df = open_table().read(make_df(spark, [("7",)], "name string"))
    assert single_key_df.collect() == [("7", 1)]
    assert get_input_buckets(single_key_df) == {
        path.name for path in (tmp_path / "snapshots").glob("*/bucket=*")
    }
    assert (
        len(get_input_buckets(single_key_df)),
        len(get_input_buckets(open_table().read())),
        open_table().read().count(),
    ) == (1, 8, 100)


def test_failed_batch_is_not_committed_and_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(NAME_VALUE_SCHEMA), ["name"]
    )
    table.upsert(1, make_df(spark, [("a", 1)], NAME_VALUE_SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "'a' AS name", "IF(id = 3, raise_error('made-up failure'), 9) AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(3, failing_df)
    assert table.read().collect() == [("a", 1)]

    table.upsert(4, make_df(spark, [("b", 4)], NAME_VALUE_SCHEMA))
    table.upsert(1, make_df(spark, [("a", 7)], NAME_VALUE_SCHEMA))

    assert table.batches() == [1, 4]
    assert sorted(table.read().collect()) == [("a", 1), ("b", 4)]
    with pytest.raises(ValueError, match="comes too late"):
        table.upsert(2, make_df(spark, [("a", 2)], NAME_VALUE_SCHEMA))


def test_reopened_table_lists_only_latest_batches(spark, tmp_path, monkeypatch):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(NAME_VALUE_SCHEMA),
            ["name"],
            snapshot_every=2,
        )

    reader = open_table()
    for batch_id in range(4):
        open_table().upsert(
            batch_id, make_df(spark, [("a", batch_id)], NAME_VALUE_SCHEMA)
        )
    listed_folders = []
    original_child_names = storage.child_names
    monkeypatch.setattr(
        storage,
        "child_names",
        lambda _, folder: listed_folders.append(folder)
        or original_child_names(spark, folder),
    )

    open_table().upsert(4, make_df(spark, [("b", 4)], NAME_VALUE_SCHEMA))

    assert sorted(reader.read().collect()) == [("a", 3), ("b", 4)]
    assert {folder.rpartition("/")[2] for folder in listed_folders} == {
        "batch=3",
        "batch=4",
    }


def test_append_table_is_readable_as_partitioned_parquet(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(NAME_VALUE_SCHEMA))
    assert table.latest() == -1

    for batch_id in (2, 5, 2):
        table.append(batch_id, make_df(spark, [("a", batch_id)], NAME_VALUE_SCHEMA))

    assert (table.latest(), table.has(2), table.has(3)) == (5, True, False)
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        ("a", 2, 2),
        ("a", 5, 5),
    ]


def test_compacted_table_reads_few_directories_without_listing(
    spark, tmp_path, monkeypatch
):
    table = CompactedTable(spark, str(tmp_path / "all"), spark.range(1).schema)
    for batch_id in [*range(103), 102, 7]:
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    superseded_paths = set(table.superseded())
    monkeypatch.delattr(storage, "child_names")

    assert sorted(row.id for row in table.read().collect()) == list(range(103))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    assert spark.read.parquet(table.folder).count() == 103

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded_paths]

    shutil.copytree(table.folder, tmp_path / "needed", ignore=ignore_superseded)
    assert len(superseded_paths) == 110
    assert_same_rows(
        CompactedTable(spark, str(tmp_path / "needed"), table.schema).read(),
        table.read(),
    )


def test_interrupted_compaction_of_legacy_table_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    table = CompactedTable(spark, str(tmp_path), spark.range(1).schema, fan_in=2)
    for batch_id in (0, 2, 3):
        AppendTable(spark, table.folder, table.schema).append(
            batch_id, spark.range(batch_id, batch_id + 1)
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_json", raise_interrupted)
        table.append(4, spark.range(0))
    assert (
        sorted(row.id for row in table.read().collect()) == [0, 2, 3]
        and table.superseded() == []
    )

    for batch_id in (4, 5, 6):
        table.append(batch_id, spark.range(6, batch_id + 1))

    assert sorted(row.id for row in table.read().collect()) == [0, 2, 3, 6]


def test_late_data_moves_end_of_life_later_or_earlier(spark, catalog, tmp_path):
    table = IncrementalCycleTable(str(tmp_path), catalog, IngestSettings(min_cycles=3))
    other_cell_samples = [sample(cycle, cell_id="other") for cycle in (1, 2, 3)]
    batches = [
        (
            [
                sample(2),
                sample(3),
                sample(4, 0.5),
                sample(5),
                sample(6, 0.8),
                *other_cell_samples,
            ],
            [2, 1, 0],
        ),
        ([sample(4, 1.0)], [4, 3, 2, 1, 0]),
        ([sample(1, 0.8)], []),
    ]
    for batch_id, (rows, expected_labels) in enumerate(batches):
        table.apply(batch_id, make_samples_df(spark, rows))
        table.apply(batch_id, make_samples_df(spark, rows))
        assert collect_column(table.read(), "rul") == [
            *expected_labels,
            None,
            None,
            None,
        ]
    last_change_df = spark.read.parquet(str(tmp_path / "cycles/changes/batch=2"))
    assert last_change_df.select(*schemas.CELL_KEY).collect() == [("A", "c1")]


def test_interrupted_batch_resumes_without_double_counting(
    spark, catalog, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    table = IncrementalCycleTable(str(tmp_path), catalog, IngestSettings(min_cycles=1))
    table.apply(1, make_samples_df(spark, [sample(1, voltage_v=3.0)]))
    second_batch_df = make_samples_df(spark, [sample(1, voltage_v=4.0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        table.apply(2, second_batch_df)
    assert collect_column(table.read(), "voltage_mean") == [3.0]

    IncrementalCycleTable(str(tmp_path), catalog, IngestSettings(min_cycles=1)).apply(
        2, second_batch_df
    )

    assert collect_column(table.read(), "voltage_mean") == [3.5]


def test_quarterly_batches_use_utc_regardless_of_session_time_zone(
    spark, session_options
):
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
    ]
    samples_df = make_samples_df(
        spark,
        [
            sample(cycle, delivered_at=timestamp)
            for cycle, timestamp in enumerate(timestamps)
        ],
    )

    with session_options({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        batches = [
            (batch_id, collect_column(batch_df, "cycle_index"))
            for batch_id, batch_df in iter_quarterly_batches(samples_df)
        ]

    assert batches == [(20244, [0]), (20251, [1])]


def test_reingested_cycles_replace_existing_features(spark, catalog, tmp_path):
    table = IncrementalFeatureTable(str(tmp_path), catalog)
    table.apply(
        1,
        make_cycles_df(
            spark,
            make_cell_cycles("kept", 8)
            + make_cell_cycles("revoked", 8)
            + make_cell_cycles("worn", 8, labelled=False),
        ),
    )
    second_batch = make_cell_cycles("revoked", 8, labelled=False) + make_cell_cycles(
        "worn", 9
    )
    for _ in range(2):
        table.apply(2, make_cycles_df(spark, second_batch))

    assert_same_rows(
        table.read().drop("last_change"),
        feature_matrix(
            make_cycles_df(spark, make_cell_cycles("kept", 8) + second_batch)
        ),
    )
    assert (
        collect_column(table.read(), "last_change") == ["kept"] * 3 + ["inserted"] * 4
    )


def test_feature_rows_are_written_and_read_without_a_shuffle(
    spark, catalog, session_options, tmp_path, monkeypatch
):
    cycles_df = make_cycles_df(
        spark, make_cell_cycles("kept", 8) + make_cell_cycles("grown", 12)
    )
    written_dfs = []
    original_append = AppendTable.append
    monkeypatch.setattr(
        AppendTable,
        "append",
        lambda *args: written_dfs.append(args[2]) or original_append(*args),
    )
    table = IncrementalFeatureTable(str(tmp_path), catalog)

    with session_options(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), redirect_stdout(io.StringIO()) as plans:
        table.apply(1, cycles_df.filter("cycle_index <= 8"))
        table.apply(2, cycles_df.filter("cycle_index > 8"))
        for df in [*written_dfs, table.read()]:
            df.explain("formatted")

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans.getvalue())
    assert shuffle_inputs and not any(
        "soh_roll_mean_5" in columns for columns in shuffle_inputs
    )
    assert_same_rows(table.read().drop("last_change"), feature_matrix(cycles_df))


def test_incremental_features_match_batch_when_history_exceeds_max_group_rows(
    spark, catalog, session_options, tmp_path
):
    cycles_df = make_cycles_df(spark, make_cell_cycles("long", 60))
    table = IncrementalFeatureTable(str(tmp_path), catalog)

    with session_options({MAX_GROUP_ROWS_OPTION: "25"}):
        table.apply(1, cycles_df.filter("cycle_index <= 20"))
        table.apply(2, cycles_df.filter("cycle_index > 20"))

    assert_same_rows(table.read().drop("last_change"), feature_matrix(cycles_df))
