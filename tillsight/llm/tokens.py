"""Byte-level BPE tokenizers, loaded from a vocabulary file and run on executors."""

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.llm.documents import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the 50k byte-level vocabularies. The regex engine tries the grouped
# alternatives in one step. Whitespace runs are capped to avoid overflowing its stack.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,65536}(?!\S)|\s"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary has one ``<token in base64> <rank>`` entry per line.

    The vocabulary is serialized with the tasks, so executors do not need the file. Special tokens
    in the input are encoded as ordinary text.
    """

    name: str
    vocabulary: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, file_name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> "Tokenizer":
        """Load a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_bytes())

    @property
    def version(self) -> str:
        """A version string that changes whenever the vocabulary or split pattern changes."""
        digest = hashlib.sha256(self.vocabulary + self.pattern.encode())
        return f"{self.name}@{digest.hexdigest()[:8]}"

    def count(self, text_column: str = "text") -> Column:
        """Return the token count of each text, without truncation; 0 for null."""

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode(batches):
                yield pa.array(map(len, encoded), pa.int64())

        return count_tokens(F.expr(text_or_empty(text_column)).cast("binary"))

    def token_ids(self, text_column: str = "text") -> Column:
        """Return the token ids of each text, without truncation; an empty array for null."""

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode(batches):
                yield pa.array(list(encoded), pa.list_(pa.int32()))

        return token_ids(F.expr(text_or_empty(text_column)).cast("binary"))

    def _encode(self, batches: Iterator[pa.Array]) -> Iterator[Iterator[np.ndarray]]:
        entries = map(bytes.split, self.vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            self.name, pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            yield (encoding.encode_to_numpy(text).view(np.int32) for text in decoded)
