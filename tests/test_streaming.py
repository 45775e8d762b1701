"""Tests for persisted results under late data, duplicates, restarts and partial failures."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_same_rows, executed_plans, rows
from tillsight.operators import lemmas
from tillsight.operators.duplicates import distinct_rows
from tillsight.queries import (
    cleaning_sql,
    customers_sql,
    sales_sql,
    sentiment_sql,
    streams,
)
from tillsight.sources.tables import SCHEMAS, table_path
from tillsight.storage import list_folder, get_checkpoint_folder, stage
from tillsight.streaming import keyed_table, runner
from tillsight.streaming.deliveries import CustomerTotals
from tillsight.streaming.keyed_table import KeyedTable
from tillsight.streaming.runner import run_append_stream, read_as_stream

STREAMS = {
    streams.stream_customer_rfm: ("invoice_lines", customers_sql.CUSTOMER_RFM),
    streams.stream_monthly_category_revenue: (
        "retail_orders",
        sales_sql.MONTHLY_CATEGORY_REVENUE,
    ),
    streams.stream_daily_sentiment: ("feedback_posts", sentiment_sql.DAILY_SENTIMENT),
    streams.stream_drop_duplicates: ("till_receipts", cleaning_sql.DISTINCT_RECEIPTS),
    streams.stream_negative_feedback_alerts: (
        "feedback_posts",
        sentiment_sql.NEGATIVE_FEEDBACK_ALERTS,
    ),
}


def copy_other_tables(source_dir: str, target_dir: Path, streamed_table: str) -> None:
    Path(table_path(target_dir, streamed_table)).mkdir(parents=True)
    for name in SCHEMAS.keys() - {streamed_table}:
        pq.write_table(
            pq.read_table(table_path(source_dir, name)), table_path(target_dir, name)
        )


def write_micro_batches(
    source_dir: str, target_dir: Path, name: str, *batch_ids: int
) -> None:
    table = pq.read_table(table_path(source_dir, name))
    for batch_id in batch_ids:
        batch = table.take(list(range(batch_id, table.num_rows, 3)))
        pq.write_table(batch, f"{table_path(target_dir, name)}/{batch_id}.parquet")


def fail_on_second_write(
    monkeypatch, *, after_writing: bool, module=keyed_table
) -> None:
    original_write, calls = module.write_whole, []

    def flaky_write(df, folder, **options):
        calls.append(folder)
        if len(calls) != 2 or after_writing:
            original_write(df, folder, **options)
        if len(calls) == 2:
            raise OSError("storage went away")

    monkeypatch.setattr(module, "write_whole", flaky_write)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_resumed_stream_processes_new_files(spark, odd_tables, tmp_path, query):
    name, sql = STREAMS[query]
    tables_dir = tmp_path / "tables"
    work_dir = str(tmp_path / "work")
    copy_other_tables(odd_tables, tables_dir, name)
    write_micro_batches(odd_tables, tables_dir, name, 2)
    query(spark, str(tables_dir), work_dir)

    # Truncate the reviews table so the alerts are correct only if the saved model is reused.
    reviews_path = table_path(tables_dir, "review_lines")
    pq.write_table(pq.read_schema(reviews_path).empty_table(), reviews_path)
    write_micro_batches(odd_tables, tables_dir, name, 0, 1)
    assert_matches_sql(query(spark, str(tables_dir), work_dir), sql, odd_tables)


@pytest.mark.parametrize("after_writing", [False, True])
def test_failed_batch_applies_exactly_once(
    spark, odd_tables, tmp_path, monkeypatch, after_writing
):
    fail_on_second_write(monkeypatch, after_writing=after_writing)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        streams.stream_customer_rfm(spark, odd_tables, str(tmp_path))
    resumed_df = streams.stream_customer_rfm(spark, odd_tables, str(tmp_path))
    assert_matches_sql(resumed_df, customers_sql.CUSTOMER_RFM, odd_tables)
    assert len(list((tmp_path / "result").iterdir())) == 3


def test_alerts_with_lexicon_join_recover_after_restart(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lemmas, "MAX_BROADCAST_FORMS", 1)
    fail_on_second_write(monkeypatch, after_writing=True, module=runner)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        streams.stream_negative_feedback_alerts(spark, odd_tables, str(tmp_path))
    resumed_df = streams.stream_negative_feedback_alerts(
        spark, odd_tables, str(tmp_path)
    )
    assert_matches_sql(resumed_df, sentiment_sql.NEGATIVE_FEEDBACK_ALERTS, odd_tables)


def test_alerts_use_one_python_worker_per_task(spark, small_tables, tmp_path):
    with executed_plans(spark) as plans:
        streams.stream_negative_feedback_alerts(spark, small_tables, str(tmp_path))
    scoring_plans = [plan for plan in plans if "verdict(" in plan]
    assert len(scoring_plans) > 1
    assert {
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) for plan in scoring_plans
    } == {1}
    assert {plan.count("tfidf(") for plan in scoring_plans} == {1}


def test_micro_batch_staging_tables_are_cleaned_up(spark, tmp_path):
    spark.range(9, numPartitions=3).write.parquet(str(tmp_path / "in"))
    stream_df = read_as_stream(spark, str(tmp_path / "in"), "id bigint", str(tmp_path))
    entries_before = set(list_folder(spark, get_checkpoint_folder(spark)))
    assert_same_rows(
        runner.run_foreach_batch(stream_df, stage, str(tmp_path)), spark.range(9)
    )
    assert set(list_folder(spark, get_checkpoint_folder(spark))) <= entries_before


def test_state_partitions_default_to_200_on_initially_small_cluster():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        runner.default_state_partitions(SimpleNamespace(sparkContext=context, conf={}))
        == 200
    )


def test_stream_is_deduplicated_before_state_store(spark, tmp_path):
    values = "array(0D, -0D, double('nan'), NULL, 1D)"
    df = spark.range(50_000).selectExpr(
        f"{values}[int(id % 5)] AS `unit.price`", "'a' AS shop"
    )
    df.write.parquet(str(tmp_path / "in"))
    stream_df = read_as_stream(spark, str(tmp_path / "in"), df.schema, str(tmp_path))
    distinct_df = distinct_rows(stream_df)
    assert "MapInArrow" in distinct_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        run_append_stream(distinct_df, str(tmp_path)),
        [(0.0, "a"), (1.0, "a"), (None, "a")],
    )


def test_upsert_resumes_from_last_committed_batch(
    spark, odd_tables, tmp_path, monkeypatch
):
    fail_on_second_write(monkeypatch, after_writing=True)
    with pytest.raises(OSError, match="storage went away"):
        streams.upsert_customer_rfm(spark, odd_tables, str(tmp_path))
    resumed_df = streams.upsert_customer_rfm(spark, odd_tables, str(tmp_path))
    assert_matches_sql(resumed_df, customers_sql.CUSTOMER_TOTALS, odd_tables)


def test_batch_merge_is_idempotent_and_order_independent(spark, table, tmp_path):
    schema = "client string, purchased_at timestamp_ntz, total_amount double"
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 11)
    batches = {
        1: table(schema, [("a", late, 5.0), ("b", early, 1.0)]),
        2: table(schema, [("a", early, 2.0), ("c", None, 3.0)]),
    }
    for batch_id in (2, 1, 2):
        totals = CustomerTotals(spark, str(tmp_path), "client", "string")
        totals.merge(batches[batch_id], batch_id)
    assert rows(totals.read()) == [
        ("a", late, 2, 7, 2),
        ("b", early, 1, 1, 1),
        ("c", None, 0, 3, 2),
    ]
    assert rows(totals.rfm().select("client", "recency")) == [
        ("a", 1),
        ("b", 11),
        ("c", None),
    ]


def test_snapshots_limit_versions_merged_on_read(spark, table, tmp_path):
    updates = [
        table("key string, n int", [(None, n), (f"k{n % 3}", n)]) for n in range(7)
    ]
    target = KeyedTable(
        spark, str(tmp_path), updates[0].schema, ["key"], versions_per_snapshot=2
    )
    for batch_id, update_df in enumerate(updates):
        target.upsert(update_df, batch_id)
    assert rows(target.read()) == [("k0", 6), ("k1", 4), ("k2", 5), (None, 6)]
    assert len({Path(file).parent for file in target.read().inputFiles()}) <= 2


def test_uncommitted_upsert_is_ignored_and_can_be_retried(spark, table, tmp_path):
    update_df = table("key string, n int", [("a", 1)])
    KeyedTable(spark, str(tmp_path), update_df.schema, ["key"]).upsert(update_df, 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    target = KeyedTable(spark, str(tmp_path), update_df.schema, ["key"])
    assert rows(target.read()) == [] and not target.applied
    target.upsert(update_df, 0)
    assert rows(target.read()) == [("a", 1)]
