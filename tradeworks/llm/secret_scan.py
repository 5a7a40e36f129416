"""Finds secrets: passwords, access keys and tokens, by pattern and by entropy.

Patterns find secrets that are written by the book.  The rest is told from
ordinary text by its randomness: a window slides over every long string of a
character class (hexadecimal, lower case with digits, base 64), keeps the count
of each character as it moves, and reports the stretches whose Shannon entropy
prose, names and paths of that class don't reach.  Strings that are random but
known to be harmless (placeholders, alphabets, labelled check-sums, parts of
addresses) are on an allow-list.

Spans count characters, end exclusive.  Null and empty texts have none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from math import log2

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
#: Characters over which entropy is taken; shorter strings are left to the patterns.
WINDOW = 24
#: Per class: its strings, what each must hold, and the bits per character from which a window counts as random.
CLASSES = (
    (re.compile(f"[0-9a-fA-F]{{{WINDOW},}}"), ("[0-9]", "[a-fA-F]"), 3.0),
    (re.compile(f"[0-9a-z]{{{WINDOW},}}"), ("[0-9].*[0-9].*[0-9]", "[a-z]"), 3.7),
    (re.compile(f"[0-9A-Za-z+/_=-]{{{WINDOW},}}"), ("[0-9].*[0-9]", "[a-z]", "[A-Z]"), 4.0),
)
#: Random-looking strings that are no secrets; matched against the string with the 12 characters before it.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|redacted|dummy|xxxx|your[_-]",
    r"(?i)abcdefgh|0123456789|qwertyui",
    r"(?i)\b(?:sha-?(?:1|224|256|384|512)|md5|crc|checksum|digest|integrity|commit|etag)\b[\"'\s:=-]{1,4}",
    r"://|base64,",
)

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")
#: count * log2(count), by which a count weighs in the entropy of a window.
_WEIGHTS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 2))]

Span = tuple[int, int, int]  # kind, start, end


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind; spans of one kind never overlap."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(0, *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if _has_long_word(text, 20):
        spans += [(1, *m.span()) for m in _ACCESS.finditer(text)]
        spans += [(2, *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def _has_long_word(text: str, least: int) -> bool:
    return len(max(text.split(), key=len, default="")) >= least


def random_stretches(word: str, least_bits: float) -> list[tuple[int, int]]:
    """Where windows of ``word`` have at least ``least_bits`` of entropy per character; windows that touch are one."""
    most = WINDOW * (log2(WINDOW) - least_bits)  # entropy is log2(n) - sum(count * log2(count)) / n
    counts = Counter(word[:WINDOW])
    weight = sum(_WEIGHTS[n] for n in counts.values())
    found: list[tuple[int, int]] = []
    for end in range(WINDOW, len(word) + 1):
        if weight <= most + 1e-9:
            start = end - WINDOW
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
        if end < len(word):
            gone, new = word[end - WINDOW], word[end]
            n = counts[gone]
            weight += _WEIGHTS[n - 1] - _WEIGHTS[n]
            counts[gone] = n - 1
            n = counts[new]
            weight += _WEIGHTS[n + 1] - _WEIGHTS[n]
            counts[new] = n + 1
    return found


def find_secrets(text: str | None, allowed: re.Pattern) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans) of ``text``, both by start and then kind.

    Stretches that touch a pattern's span or each other are reported once.
    """
    base = pattern_spans(text or "")
    if not text or not _has_long_word(text, WINDOW):
        return base, base
    taken = [(s, e) for _, s, e in base]
    for strings, needs, least_bits in CLASSES:
        for m in strings.finditer(text):
            start, end = m.span()
            if any(s <= start and end <= e for s, e in taken) or not all(re.search(n, m.group()) for n in needs):
                continue
            if allowed.search(text, max(0, start - 12), end):
                continue
            for a, b in random_stretches(m.group(), least_bits):
                if all(e <= start + a or start + b <= s for s, e in taken):
                    taken.append((start + a, start + b))
    added = [(3, s, e) for s, e in taken[len(base):]]
    return base, sorted(base + added, key=lambda s: (s[1], s[0]))


def secrets(text: str | Column, allowed: Iterable[str] = ALLOWED) -> Column:
    """Struct of ``base`` (pattern spans) and ``spans`` (all), each an array of kind (position in KINDS), start and end.

    ``allowed`` are regular expressions for random strings that aren't reported;
    pattern matches always are.
    """
    allow_list = re.compile("|".join(f"(?:{_local_flags(p)})" for p in allowed) or r"(?!)")
    span = "array<struct<kind:int,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        def rows(spans: list[Span]) -> list[dict]:
            return [{"kind": k, "start": s, "end": e} for k, s, e in spans]

        found = [find_secrets(t, allow_list) for t in texts]
        return pd.DataFrame({"base": [rows(b) for b, _ in found], "spans": [rows(s) for _, s in found]})

    return scan(F.col(text) if isinstance(text, str) else text)


def _local_flags(pattern: str) -> str:
    """A leading ``(?i)`` limited to its own pattern, so that patterns can be joined."""
    return f"(?i:{pattern[4:]})" if pattern.startswith("(?i)") else pattern
