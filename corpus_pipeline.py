"""Corpus preprocessing pipeline that turns raw documents into a training batch plan.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but
the last stage preserve the input schema. Null texts are treated as empty strings, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import exact_dedup, packing, queries, simhash
from tillsight.llm.tokens import Tokenizer
from tillsight.storage import delete_staged, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, scoring each row on its text only."""
    return queries.fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs, queries.build_history_index(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Replicated rows keep their id."""
    return queries.mix_by_temperature(docs, with_key=False)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every sequence of each document copy to a batch slot."""
    return packing.pack(docs, Tokenizer.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet for the next stage."""
    docs = queries.load_documents(spark, sf_dir)
    for _, transform in STAGES:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        delete_staged(previous_df)
    return docs
