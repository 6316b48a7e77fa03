"""Secret scans that read assignments.

Three patterns find secrets by their own looks or by a telling word right before them.
Beyond these, source and configuration text is cut into strings, names, operators, brackets
and comment marks, and read as assignments: pairs of a name and the literals assigned to it.
Declared types, several targets, strings over several lines and YAML blocks are understood. A
name that is assigned another name gets that name's literals, so a secret kept in an innocent
constant is found where it is written. Each literal is scored by the names that it
reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

KINDS = ["assign", "access", "hex", "literal"]
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of names that tell of secrets, and how much.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "apikey": 3, "token": 2, "private": 2, "signing": 2, "encryption": 2, "access": 1, "auth": 1, "bearer": 2,
    "key": 1, "pass": 2, "salt": 1, "cert": 1,
}
TOKEN = re.compile(
    r"""(?P<space>[^\S\n]+|\\\n)"""
    r"""|(?P<comment>(?<![^\s;{}()])(?:\#+|//+|--\x20)|/\*+|\*+/)"""
    r"""|(?P<string>\"{3}(?:[^"\\]|\\.|"(?!""))*\"{3}|'{3}(?:[^'\\]|\\.|'(?!''))*'{3}"""
    r"""|"(?:[^"\\\n]|\\.)*"|(?<!\w)'(?:[^'\\\n]|\\.)*'|(?<=[rbfuRBFU])'(?:[^'\\\n]|\\.)*'|`[^`]*`)"""
    r"""|(?P<block>(?<=:\x20)[|>][-+0-9]*[^\S\n]*\n(?:[^\S\n]+[^\n]*(?:\n|\Z))+)"""
    r"""|(?P<other>[=!<>]=+|->|::)"""
    r"""|(?P<assign>:=|=>|[:=])"""
    r"""|(?P<name>[^\W\d][\w.-]*)"""
    r"""|(?P<mark>[\n,;+(){}\[\]])"""
    r"""|(?P<rest>[^\s"'`,;+(){}\[\]=:]+|.)""", re.S)
BARE = re.compile(r"""[^\s"'`,;(){}\[\]]+""")  # an unquoted value
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
NAME = re.compile(r"[^\W\d][\w.]*")

Span = tuple[int, int]


def name_score(name: str) -> int:
    """The weights of the sensitive words in a name such as ``dbPassword`` or ``API_KEY``."""
    return sum(SENSITIVE.get(word.lower(), 0) for word in WORD.findall(name))


def randomness(literal: str) -> float:
    """Bits per character of the literal's own characters."""
    return sum(-n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())


def literal_score(literal: str) -> int:
    """0 for what can't be a secret (short, or with white space), more for random-looking text."""
    if len(literal) < 8 or re.search(r"\s", literal):
        return 0
    kinds = sum(bool(re.search(k, literal)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (kinds >= 2) + (randomness(literal) >= 3) + (len(literal) >= 16)


@dataclass
class Term:
    """A name, or a literal with its place in the text."""

    text: str
    span: Span
    quoted: bool


def string_term(text: str, start: int, end: int) -> Term:
    """The inside of a quoted string."""
    size = 3 if end - start >= 6 and text[start : start + 3] in ('"""', "'''") else 1
    return Term(text[start + size : end - size], (start + size, end - size), True)


def assignments(text: str) -> Iterator[tuple[list[Term], list[list[Term]]]]:
    """The assignments in ``text``: targets, and the terms of each value."""
    targets: list[Term] = []  # before the operator, and once it has come, what it assigns to
    values: list[list[Term]] | None = None
    operator, before, at = "", "\n", 0  # the last operator, and the last token that is no space
    while at < len(text):
        start = at
        if values is not None and before in (":=", "=>", ":", "=") and (bare := BARE.match(text, at)) and not TOKEN.match(text, at)["block"]:
            at, kind, token = bare.end(), "bare", bare[0]
        else:
            found = TOKEN.match(text, at)
            at, kind, token = found.end(), found.lastgroup, found[0]
        if kind == "space" or kind in ("bare", "name") and len(token) <= 2 and text[at : at + 1] in ("'", '"'):
            continue  # letters right before a string belong to it, as in r"..."
        if kind == "comment":  # what is commented out is read as well, on its own
            token = "\n"
        if kind == "assign":
            last = values.pop() if values else None
            if values is None:
                pass
            elif last and operator in (":", "=") and token == "=" and not values:
                targets += last  # a = b = value, or a type or another statement after a colon
            else:  # the last term is the name of the next pair
                if values:
                    yield targets, values
                targets = last[-1:] if last else []
            values, operator = [], token
        elif kind in ("name", "string", "bare", "rest", "block"):
            if kind == "block":
                lines = [Term(m[0], m.span(), True) for m in re.compile(r"\S[^\n]*(?<=\S)").finditer(text, text.index("\n", start), at)]
                yield targets, [lines]
                targets, values, token = [], None, "\n"
            else:
                parts = token.split("+") if kind == "bare" else [token]
                if len(parts) > 1 and all(map(NAME.fullmatch, parts)):
                    terms = [Term(part, (start, start), False) for part in parts]
                else:
                    terms = [string_term(text, start, at) if kind == "string" else Term(token, (start, at), False)]
                if values is None:
                    targets = [*(targets if before == "," else []), *terms]
                elif before == "," or not values:
                    values.append(terms)
                elif before in ("+", "(", "[", "{") or (kind == "string" and before == "string"):
                    values[-1] += terms
                token = "string" if kind == "string" else "term"
        elif token in ("\n", ";", "}") and before not in (",", "+", "(", "[", "{", ":=", "=>", "="):
            if values:
                yield targets, values
            targets, values = [], None
        elif token == "\n":
            continue
        before = token
    if values:
        yield targets, values


def assigned_literals(text: str) -> Iterator[tuple[str, str, Span]]:
    """(name, literal, span) of all assignments; names that stand for other names get their literals.

    Of the names that a literal reaches, the one with the highest score is given.
    """
    literals: dict[str, list[Term]] = {}
    sources: dict[str, set[str]] = {}  # the names that a name is assigned
    for targets, values in assignments(text):
        pairs = zip(targets, values) if len(targets) == len(values) > 1 else [(t, v) for t in targets for v in values]
        for target, terms in pairs:
            for term in terms:
                literals.setdefault(target.text, []).append(term)
                if not term.quoted:
                    sources.setdefault(target.text, set()).add(term.text)
    best: dict[str, str] = {}
    for name in sorted(literals, key=name_score, reverse=True):  # each name is reached once, from the best first
        left = [name]
        while left:
            if (one := left.pop()) not in best:
                best[one] = name
                left += sources.get(one, ())
    for name, terms in literals.items():
        for term in terms:
            if term.quoted or term.text not in literals:
                yield best[name], term.text, term.span


def secret_spans(text: str, least_score: int = 4) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the order of ``KINDS``."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        for name, literal, span in assigned_literals(text):
            if (of_name := name_score(name)) and (own := literal_score(literal)) and of_name + own >= least_score:
                found.append(("literal", *span))
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column, least_score: int = 4) -> Column:
    """The secrets in ``text``: array of (kind, start, end), in code points, end exclusive.

    Kinds: assign (a telling word and its value), access (access key ids), hex (long
    hexadecimal strings), literal (a literal assigned to a sensitive name). Null and empty
    texts have none. Spans of different kinds may overlap.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "", least_score)]
                            for t in texts], kind)

    return spans(text)
