"""Toxicity classifier that does not learn to distrust mentions of people.

A logistic model over words and word beginnings is fitted on labelled texts.
In data where a group is often insulted, its name alone would come to look
toxic.  So every labelled text that names a group is also read with the name
swapped for others and for a neutral word, and the fit is penalised for every
change of score that this causes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.shared import stored

#: Words that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "autistic"),
)
NEUTRAL = "people"
#: Labelled rows that the model is fitted on, drawn by hash; documents with longer texts are not drawn.
SAMPLE_ROWS, SAMPLE_CHARS = 20_000, 50_000
FEATURES = 300
BEGINNINGS = (4, 5, 6)
_SPLIT = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def _words(text: str | None) -> set[bytes]:
    """Distinct words, A-Z lower-cased, ASCII punctuation as white space."""
    return set((text or "").encode("utf-8", "replace").lower().translate(_SPLIT).split())


def _features(words: set[bytes]) -> set[bytes]:
    """The words, and their beginnings marked with ``*``."""
    return words.union(*[{w[:n] + b"*" for w in words if len(w) >= n} for n in BEGINNINGS])


@dataclass
class ToxicityModel:
    """``weights`` of words and of beginnings, and the score of a text with none of them."""

    bias: float
    weights: dict[bytes, float]

    def __post_init__(self):
        self.words = {f for f in self.weights if not f.endswith(b"*")}
        self.starts = [(n, {f[:-1] for f in self.weights if f.endswith(b"*") and len(f) == n + 1}) for n in BEGINNINGS]

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        words = _words(text)
        total = self.bias + sum(self.weights[w] for w in words & self.words)
        for n, known in self.starts:
            if known:
                total += sum(self.weights[w + b"*"] for w in {w[:n] for w in words} & known)
        return float(1 / (1 + np.exp(-max(-500.0, min(500.0, total)))))


def _swaps(words: set[bytes], terms) -> list[set[bytes]]:
    """The words with each group name in them replaced by every other of its line, and by a neutral word."""
    return [words - {name.encode()} | {other.encode()} for line in terms for name in line if name.encode() in words
            for other in (*line, NEUTRAL) if other != name]


def _fit(x: np.ndarray, y: np.ndarray, changes: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Newton steps on log loss + ridge * |w|^2 / 2 + fairness * sum of squared score changes / 2; the last weight is the bias."""
    penalty = np.diag(np.append(np.full(x.shape[1], ridge), 1e-6))
    penalty[:-1, :-1] += fairness * changes.T @ changes
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(labelled: DataFrame, terms=IDENTITY_TERMS, ridge: float = 0.3, fairness: float = 5.0) -> ToxicityModel:
    """Fit a model on ``labelled`` (text, toxic 0/1): at most SAMPLE_ROWS rows of it, drawn by hash.

    Rows without text or label are left out.  Without rows of both labels the
    model gives every text the share of toxic rows (0.5 without any).
    """
    rows = labelled.filter(F.col("toxic").isNotNull() & (F.length("text") <= SAMPLE_CHARS)) \
        .select("text", (F.col("toxic") > 0).cast("int").alias("toxic"))
    sample = stored(rows.orderBy(F.xxhash64("text"), "toxic").limit(SAMPLE_ROWS), "labelled")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                features = _features(_words(text))
                rows.update(features)
                if label:
                    toxic.update(features)
            yield pd.DataFrame({"feature": list(rows), "rows": list(rows.values()), "toxic": [toxic[f] for f in rows]})

    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        share = (n_toxic + 0.5) / (n + 1)
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    # How far a feature's toxic rows exceed what its frequency lets expect, in standard deviations.
    share = n_toxic / n
    excess = (F.col("toxic") - F.col("rows") * share) / F.sqrt(F.col("rows") * share * (1 - share) + 1)
    chosen = sample.mapInPandas(found, "feature binary, rows long, toxic long").groupBy("feature") \
        .agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")).filter("rows > 1") \
        .orderBy(F.abs(excess).desc(), "feature").limit(FEATURES).select("feature").collect()
    place = {bytes(r["feature"]): i for i, r in enumerate(chosen)}

    def row(words: set[bytes]) -> np.ndarray:
        out = np.zeros(len(place), np.float32)
        out[[place[f] for f in _features(words) & place.keys()]] = 1
        return out

    x, y, changes = [], [], {}
    for text, toxic in sample.toLocalIterator():
        words = _words(text)
        x.append(row(words))
        y.append(toxic)
        for swapped in _swaps(words, terms):
            change = row(swapped) - x[-1]
            if change.any():
                changes[change.tobytes()] = changes.get(change.tobytes(), 0) + 1
    # Equal changes are one row, weighted by how often they occur.
    moved = np.array([np.frombuffer(c, np.float32) * np.sqrt(k) for c, k in changes.items()]).reshape(-1, len(place))
    w = _fit(np.stack(x), np.array(y, float), moved, ridge, fairness)
    return ToxicityModel(float(w[-1]), {f: float(w[i]) for f, i in place.items()})


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add ``name``: the probability that ``text`` is toxic; a null text is empty.

    All columns are kept; one called ``name`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return documents.withColumn(name, score("text"))
