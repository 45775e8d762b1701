"""Exact deduplication against an index of all previously seen texts.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. The
index is a table of small shards, each a minimal perfect hash over distinct SHA-256 digests. A slot
stores the full digest and the key of the canonical row to keep (the ``winner_*`` columns). A digest
match is only a candidate: rows are compared byte for byte with the canonical row before removal.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import (
    aggregate,
    build_lookup_table,
    with_columns,
    with_costly_columns,
)
from tillsight.functions.sql import literal
from tillsight.llm.documents import (
    KEY_COLUMNS,
    restore_null_id,
    select_rows_by_key,
    select_keyed_text,
)
from tillsight.llm.perfect_hash import PerfectHash
from tillsight.llm.texts import Bytes
from tillsight.storage import delete_staged, stage

SHARD_DIGESTS = 4_096

# Skip single spaces, which are the most common case and need no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_NORMALIZED_TEXT = f"regexp_replace(text, {literal(_WHITESPACE_PATTERN)}, ' ')"
_DIGEST = "unhex(sha2(text, 256))"
_FIRST_KEY_AGG = "min(struct(id, tag)) AS first"

_SLOT_DTYPE = np.dtype([("digest", "<u8", 4), ("id", "<i8"), ("tag", "<i8")])
_SHARD_SCHEMA = "shard bigint, level_sizes binary, bits binary, slots binary"
_CANONICAL_SCHEMA = "digest binary, id bigint, tag bigint"
_GROUP_SCHEMA = "digest binary, copies bigint, id bigint, tag bigint, winner_id bigint, winner_tag bigint"


def build_index(
    history: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Index each distinct text with its smallest id as canonical. Save the index like any table."""
    digests = _with_digest(select_keyed_text(history, id_column, text_column))
    return _build_index_from_digests(aggregate(digests, ["digest"], _FIRST_KEY_AGG))


def extend_index(
    index: DataFrame,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a new index that also covers ``docs``, without rereading previously indexed texts.

    Existing canonical rows are preserved, and each new text uses its smallest id. The operation is
    idempotent, and empty input changes nothing.
    """
    existing = index.select("slots").mapInArrow(_unpack_slots, _CANONICAL_SCHEMA)
    incoming = _with_digest(select_keyed_text(docs, id_column, text_column)).select(
        existing.columns
    )
    entries = existing.selectExpr("*", "false AS is_new").union(
        incoming.selectExpr("*", "true")
    )
    return _build_index_from_digests(
        aggregate(entries, ["digest"], "min(struct(is_new, id, tag)) AS first")
    )


def find_exact_duplicates(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size`` in ``docs``, ``kept`` and ``text_sha256``.

    An indexed text resolves to its recorded canonical row, which is read from ``history`` or
    ``docs``. Texts that are not indexed, or whose canonical row is missing or modified, form new
    groups that keep the smallest id. Null text is treated as empty. If several rows share both id
    and text, only one is kept.
    """
    return _flag_duplicates(docs, index, history, id_column, text_column).selectExpr(
        restore_null_id("id", id_column),
        restore_null_id("keep_id", "keep_id"),
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    kept_keys = _flag_duplicates(docs, index, history, id_column, text_column).filter(
        "kept"
    )
    return select_rows_by_key(docs, kept_keys, id_column, text_column)


def _build_index_from_digests(first_keys: DataFrame) -> DataFrame:
    canonical_keys = stage(first_keys.select("digest", "first.id", "first.tag"))
    num_shards = max(1, -(-canonical_keys.count() // SHARD_DIGESTS))
    sharded = canonical_keys.selectExpr(
        "*", f"pmod(xxhash64(digest), {num_shards}) AS shard"
    )
    shards = sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    index = stage(shards.withColumn("shards", F.lit(num_shards)))
    delete_staged(canonical_keys)
    return index


def _flag_duplicates(
    docs: DataFrame,
    index: DataFrame,
    history: DataFrame | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    rows = select_keyed_text(docs, id_column, text_column, "true AS is_judged")
    digests = stage(_with_digest(rows).select(*KEY_COLUMNS, "digest"))
    groups = stage(_look_up_digests(digests, index))
    is_unique = "copies = 1 AND id = winner_id AND tag = winner_tag"
    candidate_groups = groups.filter(f"NOT ({is_unique})").select(
        "digest", "winner_id", "winner_tag"
    )
    if history is not None:
        rows = rows.union(
            select_keyed_text(history, id_column, text_column, "false AS is_judged")
        )
    comparisons = _compare_bytes(
        rows, digests.join(candidate_groups, "digest"), candidate_groups
    )
    delete_staged(digests)
    unique_rows = groups.filter(is_unique).selectExpr(
        *KEY_COLUMNS, "digest", "id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return unique_rows.unionByName(_resolve_duplicate_groups(comparisons))


def _look_up_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Return each distinct digest with its row count, smallest key and canonical key.

    If there are far more digests than slots, each shard is replicated across several lookup groups.
    """
    (num_shards,) = index.select("shards").first() or (1,)
    num_replicas = max(1, digests.count() // (num_shards * SHARD_DIGESTS))
    probes = aggregate(
        digests, ["digest"], "count(*) AS copies", _FIRST_KEY_AGG
    ).selectExpr(
        "digest",
        "copies",
        "first.*",
        f"pmod(xxhash64(digest), {num_shards * num_replicas}) AS turn",
    )
    replicas = index.selectExpr(
        "*",
        f"explode(sequence(shard, {num_shards * num_replicas - 1}, {num_shards})) AS turn",
    )
    return (
        probes.groupBy("turn")
        .cogroup(replicas.groupBy("turn"))
        .applyInArrow(_probe_shard, _GROUP_SCHEMA)
    )


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(winners)
    perfect_hash = PerfectHash.build(digests)
    slots = np.empty(len(digests), _SLOT_DTYPE)
    indices = perfect_hash.slots(digests)
    slots["digest"][indices], slots["id"][indices], slots["tag"][indices] = (
        digests,
        *winners.select(KEY_COLUMNS),
    )
    arrays = {
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "slots": slots,
    }
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"shard": winners["shard"][:1], **serialized})


def _unpack_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for serialized in chain.from_iterable(batch["slots"] for batch in batches):
        slots = np.frombuffer(serialized.as_py(), _SLOT_DTYPE)
        digests = pa.array(
            [digest.tobytes() for digest in slots["digest"]], pa.binary()
        )
        yield pa.record_batch(
            {"digest": digests, **{name: slots[name].copy() for name in KEY_COLUMNS}}
        )


def _probe_shard(asking: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_keys = {name: asking[name].to_numpy().copy() for name in KEY_COLUMNS}
    for serialized in shard.to_pylist() if len(asking) else []:
        level_sizes = np.frombuffer(serialized["level_sizes"], "<i8")
        perfect_hash = PerfectHash(
            level_sizes, np.frombuffer(serialized["bits"], "<u8")
        )
        digests = _digests_to_uint64(asking)
        entries = np.frombuffer(serialized["slots"], _SLOT_DTYPE)[
            perfect_hash.slots(digests)
        ]
        is_member = (entries["digest"] == digests).all(axis=1)
        for name, values in canonical_keys.items():
            values[is_member] = entries[name][is_member]
    probe_columns = {name: asking[name] for name in ("digest", "copies", *KEY_COLUMNS)}
    return pa.table(
        {
            **probe_columns,
            "winner_id": canonical_keys["id"],
            "winner_tag": canonical_keys["tag"],
        }
    )


def _compare_bytes(
    rows: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compare candidates with their canonical rows. Mismatches keep ``own_text`` for regrouping."""
    canonical_keys = groups.selectExpr("*", "winner_id AS id", "winner_tag AS tag")
    required_keys = build_lookup_table(
        candidates.unionByName(canonical_keys),
        KEY_COLUMNS,
        "min(winner_id) AS winner_id",
        "any(id = winner_id AND tag = winner_tag) AS is_winner",
    )
    texts = stage(_with_digest(rows.join(required_keys, KEY_COLUMNS)))
    canonical_texts = stage(
        aggregate(texts.filter("is_winner"), ["digest"], "min(text) AS model")
    )
    flagged = with_costly_columns(
        texts.filter("is_judged").join(canonical_texts, "digest", "left"),
        {"is_equal": "text <=> model"},
    )
    comparisons = stage(
        flagged.selectExpr(
            *KEY_COLUMNS,
            "digest",
            "is_equal",
            "is_winner",
            "winner_id",
            "if(is_equal, '', text) AS own_text",
            "monotonically_increasing_id() AS serial",
        )
    )
    delete_staged(texts, canonical_texts)
    return comparisons


def _resolve_duplicate_groups(comparisons: DataFrame) -> DataFrame:
    group_columns = ["digest", "is_equal", "own_text"]
    best_row_agg = "min(struct(NOT is_winner, id, tag, serial)) AS best"
    group_stats = build_lookup_table(
        comparisons, group_columns, "count(*) AS group_size", best_row_agg
    )
    return comparisons.join(group_stats, group_columns).selectExpr(
        *KEY_COLUMNS,
        "digest",
        "if(is_equal, winner_id, best.id) AS keep_id",
        "group_size",
        "serial = best.serial AND (is_winner OR NOT is_equal) AS kept",
    )


def _with_digest(rows: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(rows, {"text": _NORMALIZED_TEXT}), {"digest": _DIGEST}
    )


def _digests_to_uint64(table: pa.Table) -> np.ndarray:
    return Bytes.of(table["digest"].combine_chunks()).data.view("<u8").reshape(-1, 4)
