"""SentencePiece BPE encoding and decoding of whole texts, by backtracking over longest matches.

Merging starts from single characters and joins the neighbours whose piece scores highest.
The outcome can be found without doing all merges: a row of pieces is it if every two
neighbours, merged anew from their characters, come out as these two pieces. So the encoder
takes the longest piece that matches at a position and is compatible with the one before it;
if there is none, it goes back and tries a shorter piece before. A position where it had to
go back fails for good, as only one piece can end there in any row; a bitfield keeps these, so
the work grows with the text alone.

No piece holds a space after another character, so a text is cut before each run of spaces.
These fragments repeat a lot, and each task keeps the ids of those it has seen.

Pieces that share one score (runs of spaces in many models) are no product of such an order
of merges; fragments that hold one are merged step by step.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import places, slices

SPACE = "▁"  # stands for a space in pieces
BATCH_IDS = 1 << 18  # ids that are decoded at once; as Python numbers they take ten times their size
NEVER = -math.inf
FRAGMENT = re.compile(f"{SPACE}+[^{SPACE}]*")


def model_file(path: str):
    """The pieces and settings in a SentencePiece model file; raises if this module can't do as the library does."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, {p.type for p in model.pieces}
    if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
        raise ValueError("the model must be a BPE model with byte fallback")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the model must leave texts as they are and put a space before them")
    if kinds & {model.SentencePiece.USER_DEFINED, model.SentencePiece.UNUSED}:
        raise ValueError("models with user-defined or unused pieces are not supported")
    return model


class Encoder:
    """Encodes as the library's ``encode(text)`` without begin or end ids."""

    def __init__(self, model_path: str, most_fragments: int = 1 << 18):
        from ahocorasick import Automaton

        model = model_file(model_path)
        normal = [(k, p.piece, p.score) for k, p in enumerate(model.pieces) if p.type == p.NORMAL]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for _, piece, _ in normal):
            raise ValueError("no piece may hold a space after another character")
        self.bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.id = {piece: k for k, piece, _ in normal}
        self.score = {piece: score for _, piece, score in normal}
        shared = {score for score, n in Counter(self.score.values()).items() if n > 1}
        self.unordered = re.compile("|".join(re.escape(p) for p, s in self.score.items() if s in shared and len(p) > 1) or r"(?!)")
        characters = "".join(re.escape(p) for p in self.id if len(p) == 1)
        self.special = re.compile(f"{self.unordered.pattern}|[^{characters}]")
        self.packed = {piece: array("i", [k]).tobytes() for piece, k in self.id.items()}
        self.matches = Automaton()
        for piece in self.id:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.begins: dict[str, str] = {}
        self.ids: dict[str, bytes] = {}
        self.most_fragments = most_fragments

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging step by step; of equal scores the leftmost goes first."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        score, waiting = self.score, []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < len(parts) and (s := score.get(parts[a] + parts[b])) is not None:
                heapq.heappush(waiting, (-s, a, b, parts[a] + parts[b]))

        for k in range(len(parts) - 1):
            offer(k)
        while waiting:
            _, a, b, piece = heapq.heappop(waiting)
            if not parts[a] or not parts[b] or after[a] != b or parts[a] + parts[b] != piece:
                continue  # one of the two has been merged since
            parts[a], parts[b], after[a] = piece, "", after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            offer(before[a])
            offer(a)
        return [p for p in parts if p]

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that ``piece`` is merged from in the end; None if merging its characters gives no such piece."""
        parts, score = list(piece), self.score
        while len(parts) > 2:
            scores = [score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            if (best := max(scores)) == NEVER:
                return None
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of ``piece`` while it is merged, latest first, each with the score of the merge that ends it."""
        known = self.edges[side].get(piece)
        if known is None:
            known, part, ended = [], piece, NEVER
            while True:
                known.append((part, ended))
                if len(part) == 1:
                    break
                if (halves := self.halves(part)) is None:
                    known = []
                    break
                ended, part = self.score[part], halves[side]
            self.edges[side][piece] = known
        return known

    def fit(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``last`` (empty at the beginning): merged anew side by side, nothing joins across."""
        right = self.edge(piece, 0)
        if not last or not right:
            return bool(right)
        left, score, i, j = self.edge(last, 1), self.score, 0, 0
        while True:  # back in time, to the characters
            (a, a_ended), (b, b_ended) = left[i], right[j]
            across = score.get(a + b)
            if across is not None and across > a_ended and across >= b_ended:  # of equal scores the leftmost goes first
                return False
            a_begun = left[i + 1][1] if i + 1 < len(left) else math.inf
            b_begun = right[j + 1][1] if j + 1 < len(right) else math.inf
            if a_begun == b_begun == math.inf:
                return True
            if b_begun <= a_begun:  # the merge on the right came later
                j += 1
            else:
                i += 1

    def shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` begins with, itself apart; empty if there is none."""
        known = self.begins.get(piece)
        if known is None:
            known = self.begins[piece] = next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.id), "")
        return known

    def backtracked(self, text: str) -> list[str]:
        """The pieces of ``text``, of which every character is a piece."""
        size, compatible, longest = len(text), self.compatible, self.matches.iter_long
        failed = bytearray(size)
        found, at, last = [], 0, ""
        ahead = longest(text)  # longest matches from here on, one behind the other
        piece = next(ahead)[1]
        whole = True
        while True:
            end = at + len(piece)
            if end == size or not failed[end]:
                fits = compatible.get((last, piece))
                if fits is None:
                    fits = compatible[last, piece] = self.fit(last, piece)
                if fits:
                    found.append(piece)
                    if end == size:
                        return found
                    at, last = end, piece
                    if not whole:
                        ahead, whole = longest(text, at), True
                    piece = next(ahead)[1]
                    continue
            piece, whole = self.shorter(piece), False
            while not piece:
                failed[at] = 1
                last = found.pop()
                at -= len(last)
                piece, last = self.shorter(last), found[-1] if found else ""

    def pieces(self, fragment: str) -> list[str]:
        """The pieces of a fragment; a character that is in no piece stays as it is."""
        if not self.special.search(fragment):
            return self.backtracked(fragment)
        if self.unordered.search(fragment):
            return self.merged(fragment)
        out, begin = [], 0
        for at, character in enumerate(fragment):
            if character not in self.id:  # nothing merges with it
                out += [*(self.backtracked(fragment[begin:at]) if at > begin else ()), character]
                begin = at + 1
        return out + (self.backtracked(fragment[begin:]) if begin < len(fragment) else [])

    def _spelled(self, character: str) -> bytes:
        return array("i", [self.bytes[b] for b in character.encode()]).tobytes()

    def _ids(self, fragment: str) -> bytes:
        packed = self.packed
        return b"".join([packed.get(piece) or self._spelled(piece) for piece in self.pieces(fragment)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list."""
        if len(self.ids) > self.most_fragments:
            self.ids.clear()
            self.compatible.clear()
        encoded, sizes = [], [0]
        for text in texts.to_pylist():
            if text:
                if SPACE in text or "  " in text or text[0] == " ":
                    fragments = [f[1:] for f in FRAGMENT.findall(SPACE + text.replace(" ", SPACE))]
                else:
                    fragments = text.split(" ")
                for new in set(fragments).difference(self.ids):
                    self.ids[new] = self._ids(SPACE + new)
                encoded.append(b"".join(map(self.ids.__getitem__, fragments)))
                sizes.append(sizes[-1] + len(encoded[-1]) // 4)
            else:
                sizes.append(sizes[-1])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


class Decoder:
    """Decodes as the library's ``decode(ids)``."""

    def __init__(self, model_path: str):
        model = model_file(model_path)
        self.text: list[bytes] = []
        self.silent = {k for k, p in enumerate(model.pieces) if p.type == p.CONTROL}
        self.spaced = {k for k, p in enumerate(model.pieces) if p.type == p.NORMAL and p.piece.startswith(SPACE)}
        for p in model.pieces:
            if p.type == p.BYTE:
                self.text.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == p.UNKNOWN:
                self.text.append(model.trainer_spec.unk_surface.encode())
            else:
                self.text.append(b"" if p.type == p.CONTROL else p.piece.replace(SPACE, " ").encode())

    def texts(self, lists: pa.Array, most: int = BATCH_IDS) -> Iterator[pa.Array]:
        """The text of each list of ids, in parts of about ``most`` ids; null and empty lists give an empty text."""
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)])
        for at, count in places(ends, most):
            bounds = ends[at : at + count + 1].tolist()
            yield pa.array([self.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())

    def decode(self, ids: list[int]) -> str:
        if not self.silent.isdisjoint(ids):  # such a piece also parts the bytes of a character
            runs, silent = [[]], self.silent
            for i in ids:
                runs[-1].append(i) if i not in silent else runs.append([])
            runs = [run for run in runs if run]
            return "".join([self._text(run, first=k == 0) for k, run in enumerate(runs)])
        return self._text(ids, first=True)

    def _text(self, ids: list[int], first: bool) -> str:
        whole = b"".join(map(self.text.__getitem__, ids))
        if first and ids and ids[0] in self.spaced:
            whole = whole[1:]  # the space that encoding put before the text
        try:
            return whole.decode()
        except UnicodeDecodeError:
            return self._repaired(whole)

    @staticmethod
    def _repaired(whole: bytes) -> str:
        """Each byte that is part of no character becomes a replacement character of its own."""
        out, at = [], 0
        while at < len(whole):
            try:
                out.append(whole[at:].decode())
                break
            except UnicodeDecodeError as error:
                out += [whole[at : at + error.start].decode(), "\ufffd"]
                at += error.start + 1
        return "".join(out)


def encode(text: Column, model_path: str) -> Column:
    """The piece ids of ``text`` (array of int); null and empty texts have none.

    ``model_path`` names a SentencePiece BPE ``.model`` file that every executor can read.
    """

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model_path)
        for texts in batches:
            yield from map(encoder.encode, slices(texts))

    return ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of piece ids; null and empty lists give an empty text."""

    @arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model_path)
        for lists in batches:
            yield from decoder.texts(lists)

    return texts(ids)
