"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

A ledger is stored in a directory. Each batch writes its signed entries and the new totals, then
publishes a small commit file that references them. Readers use the latest commit, so a partially
written batch is never visible, and retried batches are deduplicated by batch id. Concurrent writers
are not supported.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import storage
from tillsight.frames import aggregate, create_local_df, require_columns
from tillsight.functions.sql import quoted
from tillsight.llm.tokens import Tokenizer

MAX_JOURNALS = 16

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_EMPTY_COMMIT = {"batches": [], "journals": [], "totals": []}


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    lang_column: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``tokens`` count per row.

    Null or empty text counts as a document with zero tokens.
    """
    require_columns(docs, [id_column, text_column, source_column, lang_column])
    return docs.select(
        F.col(quoted(id_column)).alias("doc_id"),
        F.col(quoted(source_column)).alias("source"),
        F.col(quoted(lang_column)).alias("lang"),
        F.lit(tokenizer.version).alias("tokenizer"),
        tokenizer.count(text_column).alias("tokens"),
    )


class TokenLedger:
    """A ledger of token totals backed by a directory, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, False if already committed.

        The ``doc_id``s in ``deleted`` are removed for all tokenizers; unknown ids are ignored.
        The rows of ``counts``, in the ``count_tokens`` schema, are then upserted by id and
        tokenizer. An update may change a document's source or language.

        Rows with duplicate ids in a batch are all counted, and later updated or deleted together.
        Rows with a null id are counted but cannot be changed. A null count is treated as 0, and a
        null source, language or tokenizer forms its own group.
        """
        state = self._latest()
        if str(batch_id) in state["batches"]:
            return False
        existing = self._read(state["journals"], _ENTRIES_SCHEMA)
        inserted = storage.stage(
            self._read([], _ENTRIES_SCHEMA)
            if counts is None
            else _to_ledger_entries(counts)
        )
        reversals = _build_reversal_entries(existing, inserted, deleted)
        journal = self._write(
            _compute_net_totals(
                inserted.unionByName(reversals), ["doc_id", *_GROUP_COLUMNS]
            )
        )
        storage.delete_staged(inserted)

        delta = self._read([journal], _ENTRIES_SCHEMA)
        previous_totals = self._read(state["totals"], _TOTALS_SCHEMA)
        totals = self._write(
            _compute_net_totals(
                previous_totals.unionByName(delta.drop("doc_id")), _GROUP_COLUMNS
            )
        )
        journals = [*state["journals"], journal]
        if len(journals) > MAX_JOURNALS:
            journals = [
                self._write(
                    _compute_net_totals(
                        existing.unionByName(delta), ["doc_id", *_GROUP_COLUMNS]
                    )
                )
            ]
        batches = [*state["batches"], str(batch_id)]
        commit_json = json.dumps(
            {"batches": batches, "journals": journals, "totals": [totals]}
        )
        storage.publish_note(
            self._spark, f"{self._folder}/commits/{len(batches):012}.json", commit_json
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` per non-empty (source, language, tokenizer) group."""
        return self._read(self._latest()["totals"], _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return the totals plus subtotal rows, flagged by ``all_sources`` and ``all_langs``.

        Counts are never aggregated across tokenizers.
        """
        grouping_sets = [
            ["tokenizer", *keys]
            for keys in (["source", "lang"], ["source"], ["lang"], [])
        ]
        grouped = self.totals().groupingSets(grouping_sets, *_GROUP_COLUMNS)
        return grouped.agg(
            (F.grouping("source") == 1).alias("all_sources"),
            (F.grouping("lang") == 1).alias("all_langs"),
            F.sum("documents").alias("documents"),
            F.sum("tokens").alias("tokens"),
        )

    def _latest(self) -> dict[str, list[str]]:
        folder = f"{self._folder}/commits"
        commit_files = [
            name
            for name in storage.list_folder(self._spark, folder)
            if name[0].isdigit()
        ]
        if not commit_files:
            return _EMPTY_COMMIT
        return json.loads(
            storage.read_text_file(self._spark, f"{folder}/{commit_files[-1]}")
        )

    def _read(self, tables: Sequence[str], schema: str) -> DataFrame:
        if not tables:
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{table}" for table in tables)
        )

    def _write(self, df: DataFrame) -> str:
        table = f"tables/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{table}")
        return table


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    require_columns(counts, ["doc_id", *_GROUP_COLUMNS, "tokens"])
    return counts.selectExpr(
        "cast(doc_id AS bigint) AS doc_id",
        *(f"cast({name} AS string) AS {name}" for name in _GROUP_COLUMNS),
        "1L AS documents",
        "coalesce(cast(tokens AS bigint), 0) AS tokens",
    )


def _build_reversal_entries(
    existing: DataFrame, inserted: DataFrame, deleted: DataFrame | None
) -> DataFrame:
    """Return the existing entries that a batch deletes or updates, with their counts negated."""
    affected_keys = inserted.selectExpr(
        "doc_id AS id", "tokenizer AS version", "false AS is_deleted"
    )
    if deleted is not None:
        affected_keys = affected_keys.union(
            deleted.selectExpr("cast(doc_id AS bigint)", "NULL", "true")
        )
    join_condition = F.expr("doc_id = id AND (is_deleted OR tokenizer <=> version)")
    outdated = existing.join(affected_keys.distinct(), join_condition, "left_semi")
    return outdated.selectExpr(
        "doc_id", *_GROUP_COLUMNS, "-documents AS documents", "-tokens AS tokens"
    )


def _compute_net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = aggregate(
        entries, keys, "sum(documents) AS documents", "sum(tokens) AS tokens"
    )
    return totals.filter("documents != 0 OR tokens != 0")
