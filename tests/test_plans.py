"""Test physical plan and storage properties that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.support import executed_plans, physical_plan, settings
from tillsight import storage
from tillsight.frames import (
    TooManyRowsError,
    collect_bounded,
    repartition_for_parallelism,
)
from tillsight.operators.lemmas import lemmatize_tokens
from tillsight.operators.metrics import model_scores
from tillsight.operators.split import stratified_split
from tillsight.plans.sentiment import SentimentModels
from tillsight.queries import cleaning, customers, profiling, sales, sentiment, text

UNSCALABLE_OPERATORS = (
    "Cartesian",
    "NestedLoop",
    "BatchEvalPython",
    "percentile(",
    "mode(",
)
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


@pytest.mark.parametrize(
    "query",
    [
        profiling.describe_numeric,
        profiling.column_modes,
        profiling.correlation_matrix,
        sales.age_density_curve,
        sales.monthly_category_pivot,
        customers.standardize_rfm,
        cleaning.cap_outliers,
        cleaning.impute_mode,
        text.stratified_split,
        text.first_labelled_records,
        sentiment.confusion_matrix,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_unscalable_operators(spark, small_tables, query):
    with executed_plans(spark) as plans:
        result = query(spark, small_tables)
        result.collect()
    assert any("Scan parquet" in plan for plan in plans)
    assert (
        "Window" not in physical_plan(result) or query is profiling.correlation_matrix
    )
    for plan in plans:
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert not UNPARTITIONED_WINDOW_PATTERN.search(plan)


def test_lemmatization_uses_skew_join_for_hot_keys(spark, table):
    tokens_expr = "array('boxes', 'boxes', concat('word', id)) AS tokens"
    docs = spark.range(0, 30_000, numPartitions=8).selectExpr("id", tokens_expr)
    lexicon = table("form string, lemma string", [("box", "box"), ("cat", "cat")])
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf), executed_plans(spark) as plans:
        lemmatize_tokens(docs, "id", "tokens", lexicon, max_broadcast_forms=1).toArrow()
    assert any("skew=true" in plan for plan in plans)


def test_stratified_split_prunes_text_column(spark):
    staged_df = storage.stage(
        spark.range(50).selectExpr("id", "id % 2 AS label", "'x' AS clean_text")
    )
    with executed_plans(spark) as plans:
        stratified_split(staged_df, "id", "label")
    scans = re.findall("ReadSchema: .*", "".join(plans))
    assert scans and not any("clean_text" in scan for scan in scans)


def test_evaluation_is_single_pass_and_scoring_prunes_text_column(spark, table):
    reviews = [(n, ("good kettle", "poor lid")[n % 2]) for n in range(20)]
    docs = table("id bigint, clean_text string", reviews).selectExpr(
        "*", "string(id % 2) AS label"
    )
    models = SentimentModels.fit(docs, "label")
    with executed_plans(spark) as plans:
        evaluation = models.evaluate(docs, "id", "label")
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", "".join(plans))) == 2
    scores_plan = physical_plan(model_scores(evaluation.predictions(evaluation.models)))
    assert "FileScan parquet" in scores_plan and "clean_text" not in scores_plan


def test_purchases_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = physical_plan(customers.valid_purchases(spark, small_tables))
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    "query", [text.label_top_words, sales.top_products_per_category]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, small_tables, query
):
    plan = physical_plan(query(spark, small_tables))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_repartitions_only_with_fewer_files_than_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, num_cores):
        folder = str(tmp_path / str(num_files))
        spark.range(0, 200_000, numPartitions=num_files).write.parquet(folder)
        is_shuffled = "Exchange" in physical_plan(
            repartition_for_parallelism(spark.read.parquet(folder), "id")
        )
        assert is_shuffled == (num_files < num_cores)


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "rows")


def test_stage_writes_to_checkpoint_folder(spark):
    checkpoint_path = storage.get_checkpoint_folder(spark).partition(":")[2]
    assert all(
        checkpoint_path in file for file in storage.stage(spark.range(3)).inputFiles()
    )


def test_delete_staged_removes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    staged_df = storage.stage(spark.range(3))
    folder = staged_df.inputFiles()[0].rpartition("/")[0]
    storage.delete_staged(external_df, staged_df)
    assert external_df.count() == 3 and storage.list_folder(spark, folder) == []


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
