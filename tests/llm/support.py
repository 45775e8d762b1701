"""Synthetic text generation and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import duckdb
import pyarrow.parquet as pq
import xxhash

SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vé wo zü".split()


def generate_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def read_document_texts(sf_dir: str) -> list[tuple[int, str]]:
    columns = pq.read_table(
        f"{sf_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return list(zip(*columns.values(), strict=True))


def run_corpus_sql(sql: str, sf_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql).fetchall()


def remove_repeats_brute_force(
    texts: list[tuple[int, Sequence]], window_size: int, keep_first: bool
):
    """Yield each text's id, token count, removed token count, removed spans and kept tokens."""
    counts, min_doc_ids = Counter(), {}
    for doc_id, tokens in texts:
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            counts[window] += 1
            min_doc_ids[window] = min(
                min_doc_ids.get(window, float("inf")), doc_id_sort_key(doc_id)
            )
    for doc_id, tokens in texts:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if (
                min_doc_ids[window] < doc_id_sort_key(doc_id)
                if keep_first
                else counts[window] > 1
            ):
                removal_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token
            for token, is_removed in zip(tokens, removal_mask, strict=True)
            if not is_removed
        ]
        yield doc_id, len(tokens), sum(removal_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_tokens


def compute_reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_hamming_components(values: set[int], radius: int) -> dict[int, int]:
    """Map each 64-bit value to the minimum of its connected component.

    Two values share an edge if their Hamming distance is at most ``radius``.
    """
    roots = {}
    for root in sorted(values):
        frontier = [] if root in roots else [root]
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = [
                value
                for value in values - roots.keys()
                if any(
                    ((value ^ node) % 2**64).bit_count() <= radius for node in frontier
                )
            ]
    return roots
