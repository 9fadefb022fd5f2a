"""Plain single-process versions of the text operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def fingerprint(text: str | None) -> int:
    words = BLANKS.findall(ascii_lower(text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, distance: int = 3) -> dict:
    """Smallest id reachable from every id."""
    low = {k: k for k in prints}

    def find(x):
        while low[x] != x:
            x = low[x]
        return x

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                low[max(x, y)] = min(x, y)
    return {k: find(k) for k in ids}


def contamination(text: str | None, items: list[tuple[str, str | None]], window: int = 13):
    """(words, hit words, sorted ids of the items found)."""
    words = LETTERS.findall(ascii_lower(text or ""))
    hit, found = set(), set()
    where: dict = {}
    for name, item in items:
        own = LETTERS.findall(ascii_lower(item or ""))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            where.setdefault(tuple(own[i:i + size]), set()).add(name)
    for size in {len(w) for w in where}:
        for i in range(len(words) - size + 1):
            names = where.get(tuple(words[i:i + size]))
            if names:
                hit.update(range(i, i + size))
                found |= names
    return len(words), len(hit), sorted(found)


def statistics(text: str | None) -> dict:
    text = text or ""
    words = BLANKS.findall(text)
    lines = [x for x in text.split("\n") if BLANKS.search(x)]
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


ASSIGN = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
                    r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def highest_entropy(text: str, window: int = 20) -> float:
    best = 0.0
    for i in range(len(text) - window + 1):
        counts = Counter(text[i:i + window])
        best = max(best, -sum(c / window * math.log2(c / window) for c in counts.values()))
    return best


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
