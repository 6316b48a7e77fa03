"""What the corpus operators should give, worked out one document at a time in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingles(text, length):
    words = WORD.findall(lower(text or ""))
    if not words:
        return frozenset()
    if len(words) < length:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + length]) for i in range(len(words) - length + 1))


def components(docs, length, percent=80):
    """{id: (set size, smallest linked id)} by comparing all pairs of documents that share a shingle."""
    sets = {i: shingles(t, length) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    classes = defaultdict(list)
    for i, s in sets.items():
        if s:
            classes[s].append(i)
    for same in classes.values():
        for i in same[1:]:
            a, b = sorted((root(same[0]), root(i)))
            parent[b] = a
    holders = defaultdict(list)
    for k, s in enumerate(classes):
        for shingle in s:
            holders[shingle].append(k)
    distinct, common = list(classes), Counter()
    for held in holders.values():
        common.update(combinations(held, 2))
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(distinct[a]) + len(distinct[b]) - n):
            x, y = sorted((root(classes[distinct[a]][0]), root(classes[distinct[b]][0])))
            parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def base_spans(text):
    found = []
    for kind, pattern, least in (
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24),
    ):
        found += [(m.start(), ("assign", "access", "hex").index(kind), m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def kept_lines(docs, least_documents=5, least_length=40):
    """{id: (lines, dropped, kept text)}"""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def statistics(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    words = WORD.findall(text)
    lines, seen, repeated = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeated += line in seen
        seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered), failed


def kept_passages(docs, window=50):
    """{id: (words, removed, kept words)}"""
    first = {}
    words = {i: WORD.findall(text or "") for i, text in docs}
    for i, own in words.items():
        for k in range(len(own) - window + 1):
            run = tuple(own[k : k + window])
            first[run] = min(i, first.get(run, i))
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)
    return out


def page_records(pages, least_bytes=100):
    """{id: (bytes, digest, type, refers_to)}"""
    smallest = {}
    for i, html in pages:
        smallest[html or ""] = min(i, smallest.get(html or "", i))
    out = {}
    for i, html in pages:
        size = len((html or "").encode())
        first = smallest[html or ""] if size >= least_bytes else i
        out[i] = size, sha(html or ""), "response" if first == i else "revisit", None if first == i else first
    return out


def conversation_summaries(turns, trained="assistant"):
    """{conversation: (turns, digest, loss characters, loss digest)} of (conversation, turn, role, text) rows."""
    out = {}
    for conversation in {t[0] for t in turns}:
        own = [(t[2] or "", t[3] or "") for t in sorted((t for t in turns if t[0] == conversation), key=lambda t: t[1])]
        loss = "".join(text for role, text in own if role == trained)
        out[conversation] = len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss)
    return out


def periodic_runs(text, least_words=24):
    """([(start, length, period)], text without repeats), by going through all periods."""
    words, found = WORD.findall(text or ""), {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(least_words, 3 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    runs = sorted((s, n, q) for (s, n), q in found.items())
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def full_alignment(item, words):
    """The highest local alignment score: 2 for an equal word, -1 for another, a missing or an added one."""
    best, above = 0, [0] * (len(words) + 1)
    for a in item:
        row = [0]
        for j, b in enumerate(words):
            row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best


def copies(docs, items, nearby, seed_words=3, least=0.6):
    """{(document, item): share of the full score} of texts that share a run of words with an item.

    All of the text is aligned, or with ``nearby`` only what a copy around such a run can span.
    """
    out = {}
    for i, text in docs:
        words = (text or "").split()
        for k, item in items:
            own = item.split()
            runs = {tuple(own[j : j + seed_words]) for j in range(len(own) - seed_words + 1)}
            shared = [j for j in range(len(words)) if tuple(words[j : j + seed_words]) in runs]
            span = int(len(own) * (3 - 2 * least) + 1e-9)
            parts = [words[max(0, j + seed_words - span) : j + span] for j in shared] if nearby else [words] * bool(shared)
            best = max([full_alignment(own, part) for part in parts], default=0)
            if own and best >= 2 * least * len(own) - 1e-9:
                out[i, k] = best / (2 * len(own))
    return out
