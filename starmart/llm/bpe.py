"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

No merge can join two bytes that stand side by side in no token of the
vocabulary, so a text may be cut between them. The fragments are encoded
independently and their ids strung together. Fragments repeat a lot, so each
task keeps the ids of those it has seen.

A cut must also leave the tokenizer's first split into words as it was. So there
is none after white space (a run of white space is split by what follows it),
and before an apostrophe only after a letter or digit (else ``'s`` would start a
word that it did not start before). Fewer cuts never change the ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import SPACES, fragments, slices, text_bytes, wide_space


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in order for
    the characters from U+0100 on.
    """
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(rest)}


def token_bytes(tokenizer_path: str) -> list[bytes]:
    """The bytes of each token by id, those of added tokens included."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    to_byte = byte_of_character()
    tokens = {i: bytes(to_byte[c] for c in token) for token, i in spec["model"]["vocab"].items()
              if all(c in to_byte for c in token)}
    tokens |= {added["id"]: added["content"].encode() for added in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


#: How byte-level tokenizers first split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def require_byte_level(spec: dict) -> None:
    """Raise if a tokenizer file asks for more than splitting texts by ``WORDS`` and merging their bytes."""
    words, model = spec.get("pre_tokenizer") or {}, spec["model"]
    unsupported = {
        "a normalizer": spec.get("normalizer"),
        "another split into words": words.get("type") != "ByteLevel" or words.get("add_prefix_space", True) or not words.get("use_regex", True),
        "another model than BPE": model.get("type", "BPE") != "BPE",
        "marks inside or after words": model.get("continuing_subword_prefix") or model.get("end_of_word_suffix"),
        "random merges": model.get("dropout"),
        "added tokens that depend on their surroundings": any(t.get(k) for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")),
    }
    if found := [what for what, asked in unsupported.items() if asked]:
        raise ValueError(f"the tokenizer file asks for {', '.join(found)}, which this encoder does not do")


def merger(tokenizer_path: str):
    """The merges of a byte-level BPE ``.json`` file for tiktoken, which runs them several times faster."""
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    require_byte_level(spec)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = token_bytes(tokenizer_path)
    ranks = {token: i for i, token in enumerate(tokens) if i not in added.values()}
    order = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if order != sorted(order):
        raise ValueError("token ids must follow the order of the merges")
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Encodes as ``encode(text, add_special_tokens=False)`` of a byte-level BPE tokenizer file does."""

    def __init__(self, tokenizer_path: str, most_fragments: int = 1 << 20):
        self.merger = merger(tokenizer_path)
        self.joined = np.zeros((256, 256), dtype=bool)  # pairs inside some token
        for token in token_bytes(tokenizer_path):
            self.joined[list(token[:-1]), list(token[1:])] = True
        self.alnum = np.zeros(256, dtype=bool)
        self.alnum[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
        #: Pairs that may be cut: apart in every token, no white space first, no character cut in two.
        self.forced = ~self.joined
        self.forced[list(SPACES)] = False
        self.forced[:, 0x80:0xC0] = False
        self.forced[~self.alnum, ord("'")] = False
        self.ids: dict[bytes, bytes] = {}
        self.most_fragments = most_fragments

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions inside ``data`` (UTF-8 bytes) before which it may be cut."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.flatnonzero(self.forced.ravel()[pairs] & ~wide_space(data)[:-1]) + 1

    def _ids(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if any(special in text for special in self.merger.special_tokens_set):
            ids = self.merger.encode(text, allowed_special="all")
        else:
            ids = self.merger.encode_ordinary(text)
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list."""
        data, bounds = text_bytes(texts)
        parts, where = fragments(data, bounds, self.cuts(data))
        if len(self.ids) > self.most_fragments:
            self.ids.clear()
        for part in set(parts).difference(self.ids):
            self.ids[part] = self._ids(part)
        encoded = list(map(self.ids.__getitem__, parts))
        sizes = np.zeros(len(parts) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, encoded), np.int64, len(parts)), out=sizes[1:])
        flat = pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32))
        return pa.ListArray.from_arrays(pa.array((sizes[where] // 4).astype(np.int32)), flat)


def encode(text: Column, tokenizer_path: str) -> Column:
    """The token ids of ``text`` (array of int); null and empty texts have none.

    ``tokenizer_path`` names a byte-level BPE ``.json`` file that every executor
    can read. Special strings inside a text are encoded as the library's default has them.
    """

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_path)
        for texts in batches:
            parts = [encoder.encode(part) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of token ids, special tokens included; null and empty lists give an empty text."""

    @arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = token_bytes(tokenizer_path)
        for lists in batches:
            yield pa.array([b"".join([known[i] for i in row.as_py() or ()]).decode("utf-8", "replace") for row in lists],
                           pa.string())

    return texts(ids)
