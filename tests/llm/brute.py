"""Plain versions of the operators, for tables small enough to hold in memory."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

BLANKS = " \t\n\r\x0b\x0c"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(nodes, pairs) -> dict:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def repeated_words(docs, size=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s : s + size]), i)
    rows = []
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - size + 1):
            if first[tuple(own[s : s + size])] < i:
                gone.update(range(s, s + size))
        rows.append((i, len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))))
    return rows


def vector_groups(vectors, threshold=0.95):
    good = {i: v for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    norm = {i: math.sqrt(sum(x * x for x in v)) for i, v in good.items()}
    ids = sorted(good)
    pairs = [
        (a, b) for k, a in enumerate(ids) for b in ids[k + 1 :]
        if len(good[a]) == len(good[b]) and sum(x * y for x, y in zip(good[a], good[b])) / norm[a] / norm[b] >= threshold
    ]
    links = Counter(i for pair in pairs for i in pair)
    root = components([i for i, _ in vectors], pairs)
    return [(i, links[i], root[i], root[i] == i) for i, _ in vectors]


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def fingerprint_groups(docs, bits=2):
    prints = {i: fingerprint(t) for i, t in docs}
    ids = sorted(prints)
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if (prints[a] ^ prints[b]).bit_count() <= bits]
    root = components(ids, pairs)
    return [(i, f"{prints[i]:016x}", root[i]) for i in ids]


def passages(docs, items, size=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(size, len(words))
        for s in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[s : s + n])].add(str(item))
    lengths = {len(w) for w in windows}
    rows = []
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for n in lengths:
            for s in range(len(words) - n + 1):
                if (w := tuple(words[s : s + n])) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[w]
        rows.append((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return rows


def shared_lines(docs, least=10):
    key = lambda line: ascii_lower(line.strip(BLANKS))
    lines = {i: (t or "").split("\n") for i, t in docs}
    seen = Counter(k for own in lines.values() for k in {key(x) for x in own})
    rows = []
    for i, own in lines.items():
        kept = [x for x in own if not (key(x) and seen[key(x)] >= least)]
        rows.append((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    return rows
