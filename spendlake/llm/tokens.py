"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendlake.llm.arrays import TextBytes
from spendlake.llm.word_cache import WordCachingTokenizer

# Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

_worker_tokenizer = lru_cache(maxsize=1)(WordCachingTokenizer)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``folder``, defaulting to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    highest_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path, end_id: int) -> Self:
        """Load and broadcast a ``tokenizers`` JSON file, so executors need no local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        highest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, highest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts without truncation and return concatenated ids and per-text offsets.

        Null text is treated as empty. ``end_id`` is appended to each text, and no other special
        tokens are added.
        """
        ids, offsets = _worker_tokenizer(self.definition.value).encode(
            TextBytes.of(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            PACKED_ID_DTYPE, copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))
