"""Token counts of whole texts.

The count of a text is the sum over pieces of it that the tokenizer encodes the
same alone as in the text. A piece starts where white space follows another
character: byte-level and word-level tokenizers start a new word there, and the
white space before a word stays with it. So long texts are split as well, however
long they are. Pieces repeat a lot: each task keeps the lengths of those it has
seen and encodes only new ones, in batches of about equal bytes. Encodings are
dropped at once, only lengths are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import fragments, separators, slices, text_bytes, wide_space


class TokenCounter:
    """Counts tokens as ``encode(text, add_special_tokens=False)`` of the tokenizer file gives them."""

    def __init__(self, tokenizer_path: str, batch_bytes: int = 1 << 18, most_pieces: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.batch_bytes, self.most_pieces = batch_bytes, most_pieces
        self.space = separators()
        self.lengths: dict[bytes, int] = {}

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """Positions of the white space that follows another character."""
        space = self.space[data]
        return np.flatnonzero(space[1:] & ~space[:-1] & ~wide_space(data)[:-1]) + 1

    def _learn(self, pieces: Iterable[bytes]) -> None:
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= self.batch_bytes:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in batch], add_special_tokens=False)
        self.lengths.update(zip(batch, map(len, encoded)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        data, bounds = text_bytes(texts)
        pieces, where = fragments(data, bounds, self.boundaries(data))
        if len(self.lengths) > self.most_pieces:
            self.lengths.clear()
        if new := set(pieces).difference(self.lengths):
            self._learn(new)
        sums = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(self.lengths.__getitem__, pieces), np.int64, len(pieces)), out=sums[1:])
        return np.diff(sums[where])


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text`` (long); null and empty texts have none.

    ``tokenizer_path`` names a ``.json`` file that every executor can read.
    Special strings inside a text count as the library's default has them.
    """

    @arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer_path)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *map(counter.count, slices(texts))]))

    return counts(text)
