"""Near-duplicate detection using SimHash fingerprints and covering LSH (Pagh, 2016).

Each hash table is keyed on the bits selected by one mask. For any ``radius`` bit positions, at
least one mask excludes all of them, so every pair within the radius collides in some table.
Candidate pairs are verified by Hamming distance, so there are no false negatives or positives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import build_lookup_table
from tillsight.functions.sql import Sql, literals
from tillsight.llm import arrays
from tillsight.llm.components import connected_components, find_local_roots
from tillsight.llm.documents import (
    KEY_COLUMNS,
    restore_null_id,
    select_rows_by_key,
    select_keyed_text,
)
from tillsight.llm.texts import Words, iter_block_slices
from tillsight.storage import delete_staged, stage

MAX_PLAIN_BUCKET = 512
MAX_RADIUS = 7

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_ALL_BITS = 2**64 - 1
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the smallest id in its
    connected component. Fingerprints are connected if they differ in at most ``radius`` bits.

    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved, and ``component_id`` is null only if every id in the component is null.
    """
    return _with_canonical_keys(
        docs, shingle_words, radius, id_column, text_column
    ).selectExpr(
        restore_null_id("id", id_column),
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        restore_null_id("first.id", "component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per component, with all columns unchanged."""
    components = _assign_components(docs, shingle_words, radius, id_column, text_column)
    return select_rows_by_key(
        docs,
        _first_key_per_component(components).select("first.*"),
        id_column,
        text_column,
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than a shingle is treated as one shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    sizes = np.minimum(np.diff(words.bounds), shingle_words)
    n_shingles = np.diff(words.bounds) - sizes + (sizes > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    parent_idx = arrays.get_parent_indices(arrays.sizes_to_offsets(n_shingles))
    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        text_idx = parent_idx[batch_slice]
        shingles = words.excerpts(starts[batch_slice], sizes[text_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        batch_counts = bit_counts[text_idx[0] : text_idx[-1] + 1]
        bin_offsets = 256 * (text_idx - text_idx[0])
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                bin_offsets + values, minlength=256 * len(batch_counts)
            )
            batch_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def build_covering_masks(radius: int, bits: int = _ALL_BITS) -> list[int]:
    """Build submasks of ``bits`` such that for any ``radius`` positions, some mask excludes them all.

    Each position is assigned a binary vector of length ``radius + 1``. Each non-zero vector v
    defines a mask of the positions whose vectors are not orthogonal to v. For any ``radius``
    vectors, some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    positions = [position for position in range(64) if bits >> position & 1]
    return [
        sum(
            (vectors[i % len(vectors)] & vector).bit_count() % 2 << position
            for i, position in enumerate(positions)
        )
        for vector in vectors
    ]


def build_similarity_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges (``node``, ``root``) connecting all ``fingerprint`` pairs within the radius.

    Oversized buckets are split by a second family of masks over the bits their table excludes.
    This leaves about 16 unconstrained bits, which bounds bucket size regardless of data skew. Each
    task emits only a spanning forest of the edges it finds.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS}.")
    masks = build_covering_masks(radius)
    secondary_masks = ", ".join(
        _mask_array(build_covering_masks(radius, ~mask)) for mask in masks
    )
    tables = fingerprints.select("fingerprint").distinct()
    tables = tables.selectExpr(
        "*", f"posexplode({_mask_array(masks)}) AS (table, mask)"
    )
    entries = tables.selectExpr("*", "xxhash64(table, fingerprint & mask) AS bucket")
    shared_buckets = build_lookup_table(entries, ["bucket"], "count(*) AS size").filter(
        "size > 1"
    )
    candidates = entries.join(shared_buckets, "bucket").selectExpr(
        "fingerprint",
        "bucket",
        f"explode(if(size > {MAX_PLAIN_BUCKET}, array({secondary_masks})[table], array(0L))) AS mask",
    )
    rebucketed = candidates.selectExpr(
        "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
    )
    buckets = rebucketed.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "node bigint, root bigint"
    )


def _with_canonical_keys(docs: DataFrame, *settings: int | str) -> DataFrame:
    components = _assign_components(docs, *settings)
    return components.join(_first_key_per_component(components), "root")


def _first_key_per_component(rows: DataFrame) -> DataFrame:
    return build_lookup_table(rows, ["root"], "min(struct(id, tag)) AS first")


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``root``, the smallest fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        parts = [
            compute_fingerprints(texts[block], shingle_words)
            for block in iter_block_slices(texts)
        ]
        return pa.array(np.concatenate(parts))

    rows = select_keyed_text(docs, id_column, text_column)
    fingerprints = stage(
        rows.select(*KEY_COLUMNS, fingerprint_udf("text").alias("fingerprint"))
    )
    roots = connected_components(build_similarity_edges(fingerprints, radius))
    joined = fingerprints.join(roots, F.expr("fingerprint = node"), "left")
    components = stage(
        joined.selectExpr(
            *KEY_COLUMNS, "fingerprint", "coalesce(root, fingerprint) AS root"
        )
    )
    delete_staged(fingerprints, roots)
    return components


def _find_bucket_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        n_remaining = arrays.count_remaining_elements(
            arrays.find_run_offsets(batch["bucket"].to_numpy())
        )
        left_idx, edges = np.arange(len(fingerprints)), []
        for gap in count(1):
            left_idx = left_idx[n_remaining[left_idx] > gap]
            differing_bits = (
                fingerprints[left_idx] ^ fingerprints[left_idx + gap]
            ).view(np.uint64)
            matched_idx = left_idx[np.bitwise_count(differing_bits) <= radius]
            edges.append((node_idx[matched_idx], node_idx[matched_idx + gap]))
            if not len(left_idx):
                break
        roots = nodes[
            find_local_roots(len(nodes), *map(np.concatenate, zip(*edges, strict=True)))
        ]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
        )


def _mask_array(masks: list[int]) -> Sql:
    return f"array({literals(np.array(masks, np.uint64).view(np.int64).tolist())})"
