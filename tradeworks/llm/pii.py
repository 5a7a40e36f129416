"""Finds personal data with patterns and a skip-chain conditional random field.

Patterns find what is written by the book.  The rest (a phone number repeated
without its plus sign, a user name taken from an address) is found by context:
the tokens of a document that hold digits or ``@``, and the words that repeat
the user name of an address, form a chain, and tokens that are equal or similar
are tied together however far apart they stand.
Loopy message passing over both kinds of ties settles on labels that are
consistent over the whole document.  Pattern matches are evidence that never
changes; the field adds spans for other tokens, also in texts without any match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Texts that the field's weights are fitted on, drawn by hash, and the longest text drawn.
SAMPLE_TEXTS, SAMPLE_CHARS = 3_000, 50_000
#: Probability from which a token that no pattern matches is reported.
SURE = 0.8
ROUNDS = 8
#: Log odds, at least, that two similar tokens of a document have the same label.
LEAST_AGREEMENT = 9.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Lookbehinds and possessive repeats keep long runs of digits linear without changing what matches.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile("[0-9@]")
_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z@])")
_NOT_DIGIT = re.compile("[^0-9]+")
_GROUP = re.compile("[0-9]+")
_ADDRESS = re.compile(r"[\w%+-]@[^\W_]")
_DATE = re.compile(r"(?:[12][0-9]{3}([-./ ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./ ])[0-9]{1,2}\2[12][0-9]{3})(?![0-9])")
_WORD = re.compile(r"[\w.%+-]++(?!@)")
#: What is left out of a phone number that is written loosely: the plus sign, the calling code, or brackets too.
_LEFT_OUT = [re.compile(p) for p in (r"^\+", r"^\+[0-9]{1,3}[\x20.-]+", r"^\+[0-9]{1,3}[\x20.-]+|[()]")]
#: Mailboxes of a function, not a person; as words they are ordinary.
ROLES = frozenset("abuse admin billing contact feedback hello help info jobs mail marketing news office orders postmaster "
                  "press privacy sales security service support team webmaster".split())

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the digits pass the check-sum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then start; spans of one kind never overlap."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if not _SIGN.search(text):
        return spans
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m.group())) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return spans


def _repeated_names(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Where words stand that repeat the user name of a matched address; initials and names of functions don't count."""
    names = {text[s:e].partition("@")[0].strip(".%+-").lower() for k, s, e in spans if k == 0}
    names = {n for n in names - ROLES if len(n) > 2 and re.search("[a-z]", n)}
    found = []
    for m in _WORD.finditer(text) if names else ():
        if (word := m.group().strip(".%+-")).lower() in names:
            start = m.start() + m.group().index(word)
            found.append((start, start + len(word)))
    return found


def _tokens(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """(label, start, end) of pattern matches, repeated user names and other tokens with digits or ``@``, in text order; label 0 is none."""
    tokens, end = [], 0
    taken = sorted([*((s, e, k + 1) for k, s, e in spans), *((s, e, 0) for s, e in _repeated_names(text, spans))])
    for start, stop, label in [*taken, (len(text), len(text), -1)]:
        while sign := _SIGN.search(text, end, start):
            first = last = sign.start()
            if date := _DATE.match(text, first, start):
                tokens.append((0, first, end := date.end()))
                continue
            if (number := _NUMBER.match(text, first, start)) and not text[first - 1:first].isalnum():
                first -= first > end and text[first - 1] == "(" and ")" in number.group()
                tokens.append((0, first, end := number.end()))  # written in groups
                continue
            while first > end and not text[first - 1].isspace():
                first -= 1
            while last < start and not text[last].isspace():
                last += 1
            end = last
            while text[first] in "\"'([{<" and first < last - 1:
                first += 1
            while text[last - 1] in "\"')]}>.,;:!?" and last > first + 1:
                last -= 1
            tokens.append((0, first, last))
        if label >= 0 and start >= end:
            tokens.append((label, start, stop))
        end = max(end, stop)
    return tokens


def _key(word: str) -> str:
    """Equal for tokens that likely mean the same: the last seven digits of a number, an address's user name, or the word."""
    digits = _NOT_DIGIT.sub("", word)
    if len(digits) >= 7 and not re.search("[A-Za-z@]", word):
        return digits[-7:]
    return word.partition("@")[0].lower()


def _shape(word: str) -> list[int]:
    """Features of a token's form, as numbers of set columns; digits in an address say nothing."""
    address = bool(_ADDRESS.search(word))
    groups = [] if address else _GROUP.findall(word)
    digits = sum(map(len, groups))
    return [min(digits, 20), 21 + min(word.count("."), 4), 26 + min(len(word) - digits, 9) // 3,
            30 + address, 32 + word.startswith("+"), 34 + bool(re.search("[A-Za-z]", word)), 36,
            37 + min(len(groups), 5), 43 + min(len(groups[-1]) if groups else 0, 6), 50 + bool(_DATE.match(word))]


N_SHAPES, N_LABELS = 52, len(KINDS) + 1


@dataclass
class Graph:
    """Tokens of many documents: shapes, labels that patterns gave (0: none), and ties within documents."""

    shapes: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def build_graph(documents: list[tuple[str, list[tuple[int, int, int]]]]) -> Graph:
    """One graph for all documents; each token is tied to the one before it and to a similar one.

    That is the first similar one that a pattern matched, so that a mention is as sure as any other
    however often it is repeated, or else the last similar one.
    """
    shapes, labels, chain, skip = [], [], [], []
    for text, tokens in documents:
        keys, first = [_key(text[start:end]) for _, start, end in tokens], len(labels)
        matched = {keys[i]: first + i for i in reversed(range(len(tokens))) if tokens[i][0]}
        seen: dict[str, int] = {}
        for i, (label, start, end) in enumerate(tokens):
            word, node = text[start:end], first + i
            if i:
                chain.append((node - 1, node))
            if (near := matched.get(keys[i], seen.get(keys[i], node))) != node:
                skip.append((near, node))
            seen[keys[i]] = node
            shapes.append(_shape(word))
            labels.append(label)
    return Graph(np.array(shapes, int).reshape(-1, 10), np.array(labels, int),
                 np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


@dataclass
class SkipChainField:
    """Log potentials: token shapes by label, neighbours' labels, and the reward for similar tokens to agree."""

    shapes: np.ndarray
    chain: np.ndarray
    agree: float

    def marginals(self, graph: Graph) -> np.ndarray:
        """Label probabilities of every token by loopy belief propagation; labels from patterns are fixed."""
        n = len(graph.labels)
        own = self.shapes[graph.shapes].sum(1)
        fixed = graph.labels > 0
        own[fixed] = -50.0
        own[fixed, graph.labels[fixed]] = 0.0
        own = np.exp(own - own.max(1, keepdims=True))
        ties = np.concatenate([graph.chain, graph.skip])
        forward = np.concatenate([np.broadcast_to(np.exp(self.chain), (len(graph.chain), N_LABELS, N_LABELS)),
                                  np.broadcast_to(np.exp(self.agree * np.eye(N_LABELS)), (len(graph.skip), N_LABELS, N_LABELS))])
        source, target = np.concatenate([ties[:, 0], ties[:, 1]]), np.concatenate([ties[:, 1], ties[:, 0]])
        potential = np.concatenate([forward, forward.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(ties)) + len(ties), np.arange(len(ties))])
        messages = np.full((len(source), N_LABELS), 1 / N_LABELS)
        belief = own
        for _ in range(ROUNDS):
            sent = np.einsum("ea,eab->eb", belief[source] / messages[back], potential)
            messages = 0.5 * messages + 0.5 * sent / sent.sum(1, keepdims=True)
            logs = np.zeros((n, N_LABELS))
            np.add.at(logs, target, np.log(messages))
            belief = own * np.exp(logs - logs.max(1, keepdims=True)) + 1e-30
            belief /= belief.sum(1, keepdims=True)
        return belief


def fit_field(graph: Graph, steps: int = 150, rate: float = 0.5, ridge: float = 1e-3) -> SkipChainField:
    """Fit the weights by pseudo-likelihood: each token's label given its shape and the labels it is tied to."""
    field = SkipChainField(np.zeros((N_SHAPES, N_LABELS)), np.zeros((N_LABELS, N_LABELS)), LEAST_AGREEMENT)
    n, truth = max(1, len(graph.labels)), np.eye(N_LABELS)[graph.labels]
    a, b = graph.chain.T
    p, q = graph.skip.T
    speed = np.zeros_like(field.shapes), np.zeros_like(field.chain)
    for _ in range(steps):
        score = field.shapes[graph.shapes].sum(1)
        np.add.at(score, b, field.chain[graph.labels[a]])
        np.add.at(score, a, field.chain.T[graph.labels[b]])
        np.add.at(score, q, field.agree * truth[p])
        np.add.at(score, p, field.agree * truth[q])
        chance = np.exp(score - score.max(1, keepdims=True))
        miss = truth - chance / chance.sum(1, keepdims=True)
        shapes, chain = np.zeros_like(field.shapes), np.zeros_like(field.chain)
        for column in graph.shapes.T:
            np.add.at(shapes, column, miss)
        np.add.at(chain, graph.labels[a], miss[b])
        np.add.at(chain.T, graph.labels[b], miss[a])
        # Momentum reaches the weights of rare shapes in as many steps.
        speed = (0.9 * speed[0] + rate * (shapes / n - ridge * field.shapes), 0.9 * speed[1] + rate * (chain / n - ridge * field.chain))
        field.shapes += speed[0]
        field.chain += speed[1]
        # Similar tokens are evidence for each other, never against: the weight stays at its prior or above.
        field.agree = max(LEAST_AGREEMENT, field.agree + rate * float((miss[q] * truth[p]).sum() + (miss[p] * truth[q]).sum()) / n)
    return field


def _loosely(text: str, tokens: list[tuple[int, int, int]], form: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The tokens as people also write them: phone numbers without plus sign, addresses without a dot in their domain."""
    words, loose, size = [], [], 0
    for label, start, end in tokens:
        word = text[start:end]
        if label == 1 + KINDS.index("email"):
            word = word[:word.index(".", word.index("@"))]
        elif label == 1 + KINDS.index("phone"):
            word = _LEFT_OUT[form % len(_LEFT_OUT)].sub("", word)
        words.append(word)
        loose.append((label, size, size := size + len(word)))
    return "".join(words), loose


def fit_texts(texts: Iterable[str]) -> SkipChainField:
    """Fit the field on texts labelled by the patterns, each as it is and written loosely.

    Without the loose copies the field would only learn that whatever no pattern matches is nothing.
    """
    documents = [(t, _tokens(t, pattern_spans(t))) for t in texts]
    return fit_field(build_graph([*documents, *(_loosely(*d, form) for form, d in enumerate(documents))]))


def fit_personal_data(documents: DataFrame) -> SkipChainField:
    """Fit the field on at most SAMPLE_TEXTS texts with digits or ``@``."""
    sample = documents.select("text").filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_CHARS)) \
        .orderBy(F.xxhash64("text")).limit(SAMPLE_TEXTS)
    return fit_texts(t for t, in sample.toLocalIterator())


def _possible(kind: int, word: str, names: set[str]) -> bool:
    """Whether a word can be of a kind at all; ``names`` are the keys of the text's addresses."""
    if KINDS[kind] == "email":
        return bool(_ADDRESS.search(word)) or _key(word) in names
    if KINDS[kind] == "phone":
        return 7 <= len(_NOT_DIGIT.sub("", word)) <= 15 and not re.search("[A-Za-z@]", word) and not _DATE.match(word)
    return any(k == kind for k, _, _ in pattern_spans(word))  # a match but for the digits beside it


def find_spans(texts: list[str], field: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and all spans with those that the field adds."""
    found = [pattern_spans(t) for t in texts]
    tokens = [_tokens(t, spans) for t, spans in zip(texts, found)]
    open_ = [i for i, t in enumerate(tokens) if any(label == 0 for label, _, _ in t)]
    added: list[list[Span]] = [[] for _ in texts]
    if open_:
        chance = field.marginals(build_graph([(texts[i], tokens[i]) for i in open_]))
        best, node = chance[:, 1:].argmax(1), 0
        for i in open_:
            words = [texts[i][start:end] for _, start, end in tokens[i]]
            names = {_key(w) for w in words if _ADDRESS.search(w)}
            for (label, start, end), word in zip(tokens[i], words):
                if not label and chance[node, best[node] + 1] >= SURE and _possible(int(best[node]), word, names):
                    added[i].append((int(best[node]), start, end))
                node += 1
    return [(spans, sorted(spans + more)) for spans, more in zip(found, added)]


def personal_data(text: str | Column, field: SkipChainField) -> Column:
    """Struct of two arrays, ``base`` and ``spans``, of (kind: place in KINDS, start, end in code points) for a text column."""
    span = "array<struct<kind:int,start:int,end:int>>"

    @F.pandas_udf(f"struct<base:{span},spans:{span}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        found = [pair for i in range(0, len(texts), 500)
                 for pair in find_spans([t or "" for t in texts.iloc[i:i + 500]], field)]
        return pd.DataFrame({"base": [as_rows(b) for b, _ in found], "spans": [as_rows(s) for _, s in found]})

    return find(text)


def redact(text: str | Column, field: SkipChainField) -> Column:
    """The text with every span replaced by its kind in brackets; a null text stays null."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(texts), 500):
            part = texts.iloc[i:i + 500]
            for text, (_, spans) in zip(part, find_spans([t or "" for t in part], field)):
                pieces, end = [], 0
                for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
                    if start >= end:
                        pieces += [text[end:start], f"[{KINDS[kind]}]"]
                    end = max(end, stop)
                out.append("".join([*pieces, text[end:]]) if spans else text)
        return pd.Series(out, dtype="object")

    return replace(text)
