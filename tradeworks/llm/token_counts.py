"""Exact token counts of a byte-fallback BPE model, without producing token ids.

White space binds to the word after it and no piece of such a model has a
space inside, so words merge independently and a text's count is the sum over
its words.  Each distinct word is merged once per task with a heap of adjacent
pairs over a linked list of symbols.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a task remembers; about 150 bytes each.
REMEMBERED_WORDS = 1_000_000
_WORD = re.compile("▁*[^▁]+|▁+")


class MergeCounter:
    """Counts the tokens of normalised text under the model in ``model_file``."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        m = self.model
        ids = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
        self.ranks = {m.id_to_piece(i): (-m.get_score(i), i) for i in ids}
        # Scores fall as ids rise, but a few pieces are scored out of line: rank by score, equal scores merge leftmost first.
        order = {score: r for r, score in enumerate(sorted({s for s, _ in self.ranks.values()}))}
        self.ranks = {piece: order[score] for piece, (score, _) in self.ranks.items()}
        if any("▁" in piece.lstrip("▁") for piece in self.ranks):
            raise ValueError("the model has pieces that span words")
        self.known: dict[str, int] = {}

    def merged(self, word: str) -> int:
        """Initial symbols minus merges; a symbol that stays unknown counts its UTF-8 bytes."""
        ranks, n = self.ranks, len(word)
        ends = list(range(1, n + 1))  # symbol at i covers word[i:ends[i]]; 0 once merged into the one before
        before = list(range(-1, n - 1))
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := word[i:i + 2]) in ranks]
        heapify(heap)
        count = n
        while heap:
            _, left, end = heappop(heap)
            middle = ends[left]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two symbols has changed since
            ends[left], ends[middle] = end, 0
            count -= 1
            if end < n:
                before[end] = left
                if (pair := word[left:ends[end]]) in ranks:
                    heappush(heap, (ranks[pair], left, ends[end]))
            if (previous := before[left]) >= 0 and (pair := word[previous:end]) in ranks:
                heappush(heap, (ranks[pair], previous, end))
        for i, c in enumerate(word):
            if ends[i] == i + 1 and c not in ranks:
                count += len(c.encode("utf-8", "replace")) - 1
        return count

    def count(self, text: str | None) -> int:
        """Number of tokens of ``text``, without begin or end tokens."""
        words = _WORD.findall(self.model.normalize(text or ""))
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.merged(word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(model_file: str) -> MergeCounter:
    return MergeCounter(model_file)


def token_counts(documents: DataFrame, model_file: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``: the number of tokens of ``text_col``; null and empty texts have 0.

    ``model_file`` must be readable on every executor.  All columns are kept;
    one called ``name`` is replaced.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return documents.withColumn(name, count(F.col(text_col)))
