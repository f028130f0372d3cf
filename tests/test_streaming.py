"""Tests that streaming results match batch regardless of arrival order, restarts and replays."""

import pytest
from pyspark.sql.types import StructType

from leadrank.plans import evaluation_sql, feeds, feeds_sql
from leadrank.session import overridden
from leadrank.sources.folders import SCRATCH_SETTING
from leadrank.sources.output import Output
from leadrank.streaming import keyed_table
from leadrank.streaming.keyed_table import KeyedTable
from leadrank.streaming.queries import STATE_STORE_SETTING
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    read_arrow_table,
    collect_tuples,
    write_tables,
)

TRUNCATED_CALL_LISTS_SQL = f"FROM ({evaluation_sql.CALL_LISTS}) WHERE call_order <= 25"


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that makes the next micro-batch fail between its write and its commit."""

    def inject_failure():
        original_write = Output.write

        def write_then_fail(*args):
            original_write(*args)
            monkeypatch.undo()
            raise RuntimeError("planned crash")

        monkeypatch.setattr(Output, "write", write_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("job", "options", "table", "overlap", "sql"),
    [
        (
            feeds.latest_records_stream,
            {},
            "score_requests",
            20,
            feeds_sql.LATEST_RECORDS,
        ),
        (
            feeds.request_quality_stream,
            {},
            "score_requests",
            20,
            feeds_sql.DAILY_REQUEST_COUNTS,
        ),
        (
            feeds.call_list_stream,
            {"calls": 25},
            "scored_leads",
            500,
            TRUNCATED_CALL_LISTS_SQL,
        ),
        (feeds.target_encoding_stream, {}, "insurance", 0, feeds_sql.RESPONSE_RATES),
    ],
    ids=["latest_records", "request_quality", "call_lists", "response_rates"],
)
def test_stream_recovers_from_crash_with_late_and_duplicate_rows(
    spark,
    small_data,
    tmp_path,
    crash_after_next_write,
    job,
    options,
    table,
    overlap,
    sql,
):
    rows = read_arrow_table(small_data, table)
    output_dir = f"{tmp_path}/out"
    midpoint = len(rows) // 2
    input_dir = write_tables(
        tmp_path / "in", users=read_arrow_table(small_data, "users")
    )
    write_tables(input_dir, **{table: rows[midpoint:]})
    assert job(spark, input_dir, output_dir, **options).count() > 0

    write_tables(input_dir, **{table: rows[: midpoint + overlap]})
    crash_after_next_write()
    with pytest.raises(Exception, match="planned crash"):
        job(spark, input_dir, output_dir, **options)
    assert_same_rows(
        job(spark, input_dir, output_dir, **options), run_sql(small_data, sql)
    )


def test_stream_cleans_up_scratch_tables(spark, awkward_data, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {SCRATCH_SETTING: f"{tmp_path}/scratch"}):
            assert (
                feeds.call_list_stream(spark, awkward_data, f"{tmp_path}/out").count()
                > 0
            )
    assert (tmp_path / "scratch").is_dir() and not list(
        tmp_path.glob("scratch/**/*.parquet")
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward_data, tmp_path
):
    feeds.request_quality_stream(spark, awkward_data, str(tmp_path))
    assert "RocksDB" in (tmp_path / "request_quality_progress/offsets/0").read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_keyed_table_upserts_compacts_and_ignores_incomplete_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    schema = "name string, amount int"
    table = KeyedTable(
        Output(spark, str(tmp_path)), "t", ["name"], StructType.fromDDL(schema)
    )
    assert table.read().isEmpty()
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {None: 4}, {}]
    ):
        expected |= changes
        for _ in range(2):
            table.upsert(create_df(spark, changes.items(), schema), batch_id)
            assert sorted(collect_tuples(table.read()), key=str) == sorted(
                expected.items(), key=str
            )
    assert len(list(tmp_path.glob("t/*-snapshot"))) == 2
    (tmp_path / "t/0000000009-snapshot").mkdir()
    assert dict(collect_tuples(table.read())) == expected
    with pytest.raises(ValueError, match="ahead of"):
        table.upsert(create_df(spark, [], schema), 0)
