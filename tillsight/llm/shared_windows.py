"""Remove repeated windows from a corpus that is too large for a single index.

A window is a fixed number of consecutive units (bytes or words) within one text. This module
partitions the corpus into small shards so that equal windows are always in the same shard. The
caller supplies the function that finds equal windows within a shard.

1. A window's anchor is the minimum hash of its n-grams (a minimizer). Equal windows share an
   anchor, as do most adjacent windows, so a text needs only one short record per run of windows.
2. A window whose anchor is unique in the corpus cannot repeat. Every other window is routed to the
   shard of one text containing its anchor, co-locating a passage and its copies as long segments.
3. A very frequent anchor is a hot key (``crowded``) that would overload its shard. Its segments are
   deduplicated and repartitioned by longer anchors. At the last level, anchors cover whole windows
   and an anchor's segments are identical, so shard size does not grow with the number of copies.
4. Matches are returned as one row per text and distinct segment, regardless of how often the
   segment occurs in that text or how many runs of repeated windows it contains.

Anchors are only used for routing. Windows are matched by content and segments by a 128-bit digest.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, build_lookup_table
from tillsight.llm import arrays
from tillsight.llm.documents import (
    KEY_COLUMNS,
    pack_columns,
    select_keyed_text,
    unpack_columns,
)
from tillsight.llm.texts import Bytes, Words, iter_block_slices
from tillsight.storage import delete_staged, stage

MAX_ANCHOR_RUNS = 256

_MAX_RUN_WINDOWS = 256
_SHARD_WINDOWS = 2048
_HASH_CHUNK = 2**15
_MATCH_BYTES = 2**19

_RUNS_SCHEMA = (
    "id bigint, tag bigint, anchor bigint, start bigint, size bigint, repeats boolean"
)
_SEGMENTS_SCHEMA = (
    "id bigint, tag bigint, text binary, copies bigint, earliest bigint, shard bigint, "
    "crowded boolean, text_id bigint, text_tag bigint, text_starts array<bigint>"
)
_REPEATS_SCHEMA = "id bigint, tag bigint, runs array<struct<start: bigint, end: bigint, earliest: bigint>>"
_REMOVAL_RESULT_SCHEMA = "size bigint, removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class WindowMatcher:
    """The window length, unit type and function used to find duplicate windows.

    ``match(units, length)`` returns the start offset and a small integer group id for each
    duplicate window. Two windows share a group id if and only if they are equal.
    """

    length: int
    units: type[Bytes] | type[Words]
    match: Callable[..., tuple[np.ndarray, np.ndarray]]


def remove_repeats(
    docs: DataFrame,
    windows: WindowMatcher,
    keep_first: bool,
    id_column: str,
    text_column: str,
    **output_exprs: str,
) -> DataFrame:
    """Remove repeated windows and replace the text column with ``output_exprs``, which are SQL
    expressions over ``remains.size``, ``.removed``, ``.spans`` and ``.kept``.

    With ``keep_first``, a window is removed if it also occurs in a document with a smaller id.
    Otherwise it is removed if it occurs at any other position in the corpus.
    """
    if windows.length < 1:
        raise ValueError("A window needs a length of at least 1.")
    rows = select_keyed_text(
        docs,
        id_column,
        text_column,
        f"{pack_columns(docs.drop(text_column))} AS document",
    )
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    earliest_expr = "id" if keep_first else "0L"
    texts = rows.selectExpr(
        *KEY_COLUMNS, "text", "1L AS copies", f"{earliest_expr} AS earliest"
    )
    length = windows.length
    repeats = _find_repeats(
        texts, windows, sorted({-(-length // 4), length - length // 8, length})
    )
    runs_expr = "filter(runs, run -> run.earliest < id)" if keep_first else "runs"
    spans_expr = f"transform({runs_expr}, run -> struct(run.start AS start, run.end + {length - 1} AS end))"
    removal_spans = aggregate(
        repeats, KEY_COLUMNS, f"sort_array(flatten(collect_set({spans_expr}))) AS spans"
    )

    @F.arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [
            _remove_spans(windows.units.of(text[block]), spans[block])
            for block in iter_block_slices(text)
        ]
        return pa.concat_arrays(parts)

    deduped = rows.join(removal_spans, KEY_COLUMNS, "left").withColumn(
        "remains", remove_spans_udf("text", "spans")
    )
    return unpack_columns(
        deduped, "document", **{name: F.expr(sql) for name, sql in output_exprs.items()}
    )


def _find_repeats(
    texts: DataFrame, windows: WindowMatcher, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Find the runs of repeated windows in each text and the earliest document containing each.

    An input text represents ``copies`` occurrences, the first of which is in document ``earliest``.
    The output has one row of ``runs`` per text and distinct segment that contains repeats.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    segments = _pieces_that_may_repeat(texts, windows, anchor_length)
    agg_exprs = ["sum(copies) AS copies", "min(earliest) AS earliest"]
    group_columns = [*KEY_COLUMNS, "text", "shard"]
    candidates = segments.filter("NOT crowded").select(
        *group_columns, "copies", "earliest"
    )
    recursive_results = []
    if not segments.filter("crowded").isEmpty():
        hot_segments = aggregate(segments.filter("crowded"), group_columns, *agg_exprs)
        if remaining_lengths:
            staged_segments = stage(hot_segments.drop("shard"))
            recursive_results.append(
                stage(
                    _merge_runs(
                        _find_repeats(staged_segments, windows, remaining_lengths)
                    )
                )
            )
            delete_staged(staged_segments)
        else:
            candidates = candidates.unionByName(hot_segments)
    shards = aggregate(
        candidates.repartition("shard"), group_columns, *agg_exprs
    ).sortWithinPartitions("shard")
    repeats = shards.mapInArrow(
        partial(_match_shards, windows=windows), _REPEATS_SCHEMA
    )
    for result in recursive_results:
        repeats = repeats.unionByName(result)
    locations = segments.select(*KEY_COLUMNS, "text_id", "text_tag", "text_starts")
    run_expr = (
        "struct(at + run.start AS start, at + run.end AS end, run.earliest AS earliest)"
    )
    return locations.join(repeats, KEY_COLUMNS).selectExpr(
        "text_id AS id",
        "text_tag AS tag",
        f"flatten(transform(text_starts, at -> transform(runs, run -> {run_expr}))) AS runs",
    )


def _merge_runs(repeats: DataFrame) -> DataFrame:
    """Merge adjacent runs split by longer anchors before they are propagated to every copy."""
    merge_condition = "{0}.end <=> {1}.start AND {0}.earliest <=> {1}.earliest"
    first_runs = f"filter(runs, (run, i) -> NOT ({merge_condition.format('get(runs, i - 1)', 'run')}))"
    last_runs = f"filter(runs, (run, i) -> NOT ({merge_condition.format('run', 'get(runs, i + 1)')}))"
    run_expr = "struct(head.start AS start, tail.end AS end, head.earliest AS earliest)"
    texts = aggregate(
        repeats, KEY_COLUMNS, "sort_array(flatten(collect_list(runs))) AS runs"
    )
    return texts.selectExpr(
        *KEY_COLUMNS,
        f"zip_with({first_runs}, {last_runs}, (head, tail) -> {run_expr}) AS runs",
    )


def _pieces_that_may_repeat(
    texts: DataFrame, windows: WindowMatcher, anchor_length: int
) -> DataFrame:
    find_runs = partial(
        _compute_anchor_runs, windows=windows, anchor_length=anchor_length
    )
    runs = stage(texts.mapInArrow(find_runs, _RUNS_SCHEMA))
    anchors = build_lookup_table(
        runs,
        ["anchor"],
        "count(*) > 1 OR any(repeats) AS shared",
        f"count(*) > {MAX_ANCHOR_RUNS} AS crowded",
        f"min(xxhash64(id, tag) ^ (start DIV {_SHARD_WINDOWS})) AS home",
    )
    run_expr = "struct(start, size, if(crowded, anchor, home) AS shard, crowded)"
    candidates = aggregate(
        runs.join(anchors.filter("shared"), "anchor"),
        KEY_COLUMNS,
        f"sort_array(collect_set({run_expr})) AS runs",
    )
    segments = texts.join(candidates, KEY_COLUMNS).mapInArrow(
        partial(_extract_segments, windows=windows), _SEGMENTS_SCHEMA
    )
    staged_segments = stage(segments)
    delete_staged(runs)
    return staged_segments


def _compute_anchor_runs(
    batches: Iterable[pa.RecordBatch], windows: WindowMatcher, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        units = windows.units.of(batch["text"])
        changes, anchors, recurrences = _find_anchor_changes(
            units.codes(), windows.length, anchor_length
        )
        text_starts = units.bounds[:-1]
        start_limits = np.maximum(text_starts, units.bounds[1:] - windows.length + 1)
        bounds = np.sort(np.concatenate([changes, text_starts, start_limits]))
        n_splits = np.maximum(np.diff(bounds) - 1, 0) // _MAX_RUN_WINDOWS
        split_points = np.repeat(
            bounds[:-1], n_splits
        ) + _MAX_RUN_WINDOWS * arrays.concat_ranges(1, n_splits)
        bounds = np.sort(np.concatenate([bounds, split_points]))
        text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
        is_run = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < start_limits[text_idx])
        text_idx = text_idx[is_run]
        start = bounds[:-1][is_run]
        end = bounds[1:][is_run]
        anchor_recurs = np.searchsorted(recurrences, start) < np.searchsorted(
            recurrences, end - 1
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(text_idx),
                "tag": batch["tag"].take(text_idx),
                "anchor": anchors[np.searchsorted(changes, start, "right") - 1].view(
                    np.int64
                ),
                "start": start - text_starts[text_idx],
                "size": end - start,
                "repeats": anchor_recurs | (batch["copies"].to_numpy()[text_idx] > 1),
            }
        )


def _find_anchor_changes(
    codes: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the anchors at those offsets, and the
    offsets after which the anchor moves to another occurrence of the same hash."""
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for offset in range(0, len(codes) - length + 1, _HASH_CHUNK):
        hashes = codes[offset : offset + _HASH_CHUNK + length].astype(np.uint64)
        for level, step in enumerate(_doubling_steps(anchor_length)):
            hashes = (
                hashes[:-step] * pow(arrays.GOLDEN_GAMMA, 2**level, 2**64)
                + hashes[step:]
            )
        min_hashes = hashes = (hashes ^ (hashes >> 32)) * arrays.GOLDEN_GAMMA
        for step in _doubling_steps(length - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(np.concatenate([[offset == 0], ~is_unchanged]))
        recurrences = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
        )
        results.append((offset + changes, min_hashes[changes], offset + recurrences))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _doubling_steps(length: int) -> list[int]:
    return [
        min(2**level, length - 2**level) for level in range((length - 1).bit_length())
    ]


def _extract_segments(
    batches: Iterable[pa.RecordBatch], windows: WindowMatcher
) -> Iterator[pa.RecordBatch]:
    """Extract candidate runs as one row per text and distinct segment. Adjacent runs in the same
    shard are merged, except for hot anchors, because short segments deduplicate better.
    """
    for batch in _split_batches(batches):
        text_idx = arrays.get_parent_indices(
            arrays.sizes_to_offsets(batch["runs"].value_lengths().to_numpy())
        )
        start, size, shard, is_hot = map(np.asarray, batch["runs"].flatten().flatten())
        cumulative_gap = start - arrays.sizes_to_offsets(size)[:-1]
        bounds = arrays.find_run_offsets(
            text_idx, shard, cumulative_gap, np.cumsum(is_hot)
        )
        first_run, last_run = bounds[:-1], bounds[1:] - 1
        units = windows.units.of(batch["text"])
        text_idx = text_idx[first_run]
        sizes = start[last_run] + size[last_run] - start[first_run] + windows.length - 1
        segments = units.excerpts(units.bounds[text_idx] + start[first_run], sizes)
        digests = b"".join(
            hashlib.blake2b(segment, digest_size=16).digest() for segment in segments
        )
        ids, tags = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        order = np.lexsort((tags, ids, text_idx))
        group_offsets = arrays.find_run_offsets(
            text_idx[order], ids[order], tags[order]
        )
        unique_idx = order[group_offsets[:-1]]
        text_idx = text_idx[unique_idx]
        yield pa.record_batch(
            {
                "id": ids[unique_idx],
                "tag": tags[unique_idx],
                "text": pa.array(
                    [segments[i] for i in unique_idx.tolist()], pa.binary()
                ),
                "copies": batch["copies"].to_numpy()[text_idx] * np.diff(group_offsets),
                "earliest": batch["earliest"].take(text_idx),
                "shard": shard[first_run[unique_idx]],
                "crowded": is_hot[first_run[unique_idx]],
                "text_id": batch["id"].take(text_idx),
                "text_tag": batch["tag"].take(text_idx),
                "text_starts": pa.ListArray.from_arrays(
                    group_offsets.astype(np.int32), start[first_run[order]]
                ),
            }
        )


def _match_shards(
    batches: Iterable[pa.RecordBatch], windows: WindowMatcher
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "shard"):
        shard_offsets = arrays.find_run_offsets(batch["shard"].to_numpy())
        for start, end in arrays.iter_chunk_ranges(
            Bytes.of(batch["text"]).bounds[shard_offsets], _MATCH_BYTES
        ):
            yield _find_segment_repeats(
                batch[shard_offsets[start] : shard_offsets[end]], windows
            )


def _find_segment_repeats(
    segments: pa.RecordBatch, windows: WindowMatcher
) -> pa.RecordBatch:
    units = windows.units.of(segments["text"])
    starts, group_ids = windows.match(units, windows.length)
    segment_idx = arrays.get_parent_indices(units.bounds)
    earliest = segments["earliest"].to_numpy()[segment_idx]
    earliest_by_group = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest_by_group, group_ids, earliest[starts])
    earliest[starts] = earliest_by_group[group_ids]
    is_repeated = (segments["copies"].to_numpy() > 1)[segment_idx]
    is_repeated &= arrays.count_remaining_elements(units.bounds) >= windows.length
    is_repeated[starts] = True
    bounds = arrays.find_run_offsets(segment_idx, is_repeated, earliest)
    is_repeated_run = is_repeated[bounds[:-1]]
    start = bounds[:-1][is_repeated_run]
    end = bounds[1:][is_repeated_run]
    offset = units.bounds[segment_idx[start]]
    runs = pa.StructArray.from_arrays(
        [start - offset, end - offset, earliest[start]], ["start", "end", "earliest"]
    )
    list_offsets = arrays.find_run_offsets(segment_idx[start])
    matched_idx = segment_idx[start[list_offsets[:-1]]]
    return pa.record_batch(
        {
            "id": segments["id"].take(matched_idx),
            "tag": segments["tag"].take(matched_idx),
            "runs": pa.ListArray.from_arrays(list_offsets.astype(np.int32), runs),
        }
    )


def _remove_spans(units: Bytes | Words, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's sorted spans and remove the units they cover."""
    text_idx = arrays.get_parent_indices(
        arrays.sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    start, end = (
        units.bounds[text_idx] + field.to_numpy() for field in spans.flatten().flatten()
    )
    end = np.maximum.accumulate(end)
    group_offsets = arrays.find_run_offsets(
        text_idx, np.cumsum(start > np.roll(end, 1))
    )
    text_idx, start, end = (
        text_idx[group_offsets[:-1]],
        start[group_offsets[:-1]],
        end[group_offsets[1:] - 1],
    )
    edges = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), units.bounds[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_bounds = np.searchsorted(text_idx, np.arange(len(units.bounds)))
    removed_before = arrays.sizes_to_offsets(end - start)[span_bounds]
    relative_spans = [start - units.bounds[text_idx], end - units.bounds[text_idx]]
    fields = {
        "size": np.diff(units.bounds),
        "removed": np.diff(removed_before),
        "spans": pa.ListArray.from_arrays(
            span_bounds.astype(np.int32),
            pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
        ),
        "kept": units.joined(keep_mask, units.bounds - removed_before).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block] for batch in batches for block in iter_block_slices(batch["text"])
    )
