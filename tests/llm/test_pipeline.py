"""End-to-end tests for the corpus pipeline, from raw documents to batches."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    find_hamming_components,
    run_corpus_sql,
    compute_reference_simhash,
    words_of,
)
from tests.support import rows
from tillsight.storage import stage


def collect_stage_outputs(spark, docs, sf_dir: str) -> list[list]:
    results = []
    for name, transform in corpus_pipeline.STAGES:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        assert name == "packing" or docs.dtypes == previous_df.dtypes
        results.append(docs.collect())
    return results


def test_each_stage_transforms_previous_stage_output(spark, small_tables, odd_docs):
    base_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    edge_case_df = odd_docs.withColumn("doc_id", odd_docs.doc_id + 10_000)
    docs = base_df.unionByName(edge_case_df, allowMissingColumns=True)
    non_toxic, exact_deduped, near_deduped, mixed, packed = collect_stage_outputs(
        spark, docs, small_tables
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    labels = run_corpus_sql("SELECT doc_id, toxic FROM labels", small_tables)
    confusion_matrix = Counter(
        (toxic, doc_id in non_toxic_ids) for doc_id, toxic in labels
    )
    assert (
        confusion_matrix[1, False] > confusion_matrix[1, True]
        and confusion_matrix[0, True] > 10 * confusion_matrix[0, False]
    )

    assert set(exact_deduped) < set(non_toxic)
    assert {words_of(row.text) for row in exact_deduped} == {
        words_of(row.text) for row in non_toxic
    }
    assert len({row.text or "" for row in exact_deduped}) == len(exact_deduped)

    fingerprints = {row: compute_reference_simhash(row.text) for row in exact_deduped}
    roots = find_hamming_components(set(fingerprints.values()), 3)
    assert sorted(roots[fingerprints[row]] for row in near_deduped) == sorted(
        set(roots.values())
    )

    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    packed_doc_ids = [row.doc_id for row in packed if row.token_start == 0]
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)


def test_empty_input_returns_no_batches(spark, small_tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{name}").empty_table(), tmp_path / name
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
