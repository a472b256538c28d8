"""Plain-Python definitions the operators are compared with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import permutations
from math import log10

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingles(text: str | None, n: int) -> frozenset:
    found = words(lower(text))
    return frozenset(tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))) if found else frozenset()


def duplicate_groups(rows: list[tuple], n: int, percent: int) -> set[tuple]:
    sets = [(r[0], shingles(r[1], n)) for r in rows]
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, (a, own) in enumerate(sets):
        for j, (b, other) in enumerate(sets[:i]):
            if own and other and 100 * len(own & other) >= percent * len(own | other) or a is not None and a == b and own and other:
                group[top(i)] = top(j)
    lowest: dict[int, int] = {}
    for i, (doc, _) in enumerate(sets):
        if doc is not None:
            lowest[top(i)] = min(doc, lowest.get(top(i), doc))
    return {(doc, len(own), lowest.get(top(i), doc) if own else doc) for i, (doc, own) in enumerate(sets)}


def without_shared_lines(rows: list[tuple], min_docs: int) -> Counter:
    def key(line: str) -> str:
        return lower(line).strip("\x20\x09\x0a\x0b\x0c\x0d")

    seen = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc)
    out = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(seen[key(line)]) < min_docs]
        out[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def without_earlier_windows(rows: list[tuple], n: int) -> Counter:
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        found = words(text)
        for i in range(len(found) - n + 1):
            if doc is not None:
                window = tuple(found[i : i + n])
                first[window] = min(doc, first.get(window, doc))
    out = Counter()
    for doc, text, *_ in rows:
        found, gone = words(text), set()
        for i in range(len(found) - n + 1):
            if doc is not None and first[tuple(found[i : i + n])] < doc:
                gone.update(range(i, i + n))
        out[doc, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
    return out


def benchmark_hits(rows: list[tuple], items: list[tuple], n: int) -> Counter:
    def split(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in items:
        found = split(text)
        size = min(n, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[i : i + size])].add(item)
    out = Counter()
    for doc, text, *_ in rows:
        found, hit, seen = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if own := windows.get(tuple(found[i : i + size])):
                    hit.update(range(i, i + size))
                    seen |= own
        out[doc, len(found), len(hit), tuple(sorted(map(str, seen)))] += 1
    return out


def quality_counts(text: str | None) -> tuple:
    found = words(text)
    windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    repeated = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def backoff_scores(rows: list[tuple], worth, order: int = 2) -> list[tuple]:
    """(doc_id, tokens, known, unigram score, model score) of (doc_id, held_out, text) rows."""
    end = None
    texts = [(doc, held, [*words(lower(text)), end]) for doc, held, text in rows]
    seen: Counter = Counter()

    def contexts(tokens):
        before = (end, *tokens)
        return [(before[max(0, i + 2 - order) : i + 1], token) for i, token in enumerate(tokens)]

    for _, held, tokens in texts:
        if not held:
            for context, token in contexts(tokens):
                seen.update((*context[i:], token) for i in range(len(context) + 1))
    single = {gram[0]: count for gram, count in seen.items() if len(gram) == 1}
    total, distinct = sum(single.values()), len(single)
    kept = {n: worth([sum(count == c and len(gram) == n for gram, count in seen.items()) for c in range(1, 7)]) for n in range(2, order + 1)}
    followers = defaultdict(list)
    for gram in seen:
        followers[gram[:-1]].append(gram[-1])

    def chance(context, token) -> float:
        if not context:
            return (single.get(token, 0) + 0.5) / (total + 0.5 * (distinct + 1))
        count = seen[(*context, token)]
        if count:
            own = kept[len(context) + 1]
            return (own[count] if count < len(own) else count) / (seen[context] + 0.5)
        return left(context) * chance(context[1:], token)

    @cache
    def left(context) -> float:
        own = followers[context]
        return (1 - sum(chance(context, t) for t in own)) / (1 - sum(chance(context[1:], t) for t in own))

    return [
        (doc, len(tokens), sum(t in single for t in tokens), sum(log10(chance((), t)) for t in tokens), sum(log10(chance(c, t)) for c, t in contexts(tokens)))
        for doc, _, tokens in texts
    ]


def equal_texts(rows: list[tuple]) -> Counter:
    """(doc_id, keep_id, group size, kept, normalised text) of (doc_id, text) rows."""
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    out = Counter()
    for text, ids in groups.items():
        keep = min((doc for doc in ids if doc is not None), default=None)
        out.update((doc, keep, len(ids), doc == keep, text) for doc in ids)
    return out


def filter_steps(rows: list[tuple], marks: dict[int, tuple[int, int]]) -> Counter:
    """Every order of the filters applied one by one to (doc_id, text, source) rows."""
    by_id = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    seen, fails = set(), [set() for _ in rows]
    for i in by_id:
        text = rows[i][1] or ""
        found = words(text)
        if len(found) < 200:
            fails[i].add("A")
        if 100 * len(set(found)) < 50 * len(found):
            fails[i].add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            fails[i].add("C")
        if re.search(r"[#$%&*|]", text):
            fails[i].add("D")
        if text in seen:
            fails[i].add("E")
        seen.add(text)
    out = Counter()
    for part in {row[2] or "" for row in rows}:
        own = [i for i, row in enumerate(rows) if (row[2] or "") == part]
        found, total = [], Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, start=1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                total[name] += len(gone)
                redundant = sum(name in fails[i] for i in own) - len(gone)
                lost = [sum(marks.get(rows[i][0], (0, 0))[k] for i in gone) for k in (0, 1)]
                found.append((name, ("".join(order), step, len(left), len(gone), redundant, sum(fails[i] == {name} for i in own), *lost)))
        out.update((part, *row, total[name]) for name, row in found)
    return out


def source_differences(rows: list[tuple], min_docs: int, top: int) -> Counter:
    """(lang, source, part, item, value, rank) of (lang, source, text) rows, with every share compared."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = Counter()
    for lang, seen in docs.items():
        terms = [t for t, n in seen.items() if n >= min_docs]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        whole, each = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for source, p in each.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in terms), other) for other, q in each.items() if other != source]
            out_of = [(whole[t] - p[t], t) for t in terms if own[source][t] and p[t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", out_of, top)):
                ordered = sorted(found, key=lambda f: (f[0], f[1].encode()))[:last]
                out.update((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, start=1))
    return out
