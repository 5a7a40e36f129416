"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

With one error in a word, one of its halves is intact.  So each word is
searched twice in an FM-index of the delimited vocabulary: its first half is
matched exactly from the front and extended across the second half with one
error, and its second half from the back across the first.  The index that is
read from the front is that of the mirrored words.

The vocabulary is sorted and dealt in ranges, once by the words and once by
the mirrored words.  A range is an index of its own, and a word visits the
ranges that hold words with its half, so no index grows with the vocabulary and
every near word is found exactly once.
"""

from __future__ import annotations

from bisect import bisect_right
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.shared import stored

#: Words in one index, and words that one task searches in it.
INDEX_WORDS, SEARCH_WORDS = 100_000, 200_000
#: Words searched together.
BATCH = 20_000
#: Shortest word, fewest occurrences, and how many times as frequent a word must be for a rarer one to be its variant.
LEAST_LENGTH, LEAST_COUNT, LEAST_RATIO = 5, 3, 2

FOUND = "word string, n_near long, form_n long, form string"


class SuffixRanks:
    """FM-index of distinct words, given in ascending order, each between delimiters.

    Suffixes end at their word's delimiter; equal ones keep the order of their
    words.  An interval of suffix ranks stands for all places of a string, and
    ``extend`` narrows it to those that follow a given symbol.  The delimiter
    (symbol 0) is the character U+0000, which words can't hold.
    """

    def __init__(self, words: list[str]):
        self.count = len(words)
        characters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(characters, return_inverse=True)
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        self.n = len(text)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(self.n) - 1  # characters before the delimiter
        rank, width = text, 1
        while width < sizes.max(initial=0):  # rank suffixes by twice as many characters each time
            after = np.zeros(self.n, np.int64)
            inside = np.flatnonzero(left >= width)
            after[inside] = rank[inside + width] + 1
            rank = np.unique(rank * (self.n + 2) + after, return_inverse=True)[1]
            width *= 2
        self.before = text[np.argsort(rank, kind="stable") - 1]  # the symbol before each suffix, by rank
        by_symbol = np.argsort(self.before, kind="stable")
        # A suffix's position in this list is the rank that extending it by the symbol before it gives.
        self.places = self.before[by_symbol] * (self.n + 1) + by_symbol
        self.earlier = np.full(self.n, -1)  # the previous rank with the same symbol before it
        same = np.flatnonzero(np.diff(self.before[by_symbol]) == 0)
        self.earlier[by_symbol[same + 1]] = by_symbol[same]

    def symbols(self, words: list[str]) -> np.ndarray:
        """The words' characters as symbols, one past the alphabet for those that no indexed word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        found = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(found, len(self.alphabet) - 1)] == codes
        return np.where(known, found, len(self.alphabet))

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of ``symbol`` followed by what the given intervals stand for."""
        at = symbol * (self.n + 1)
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def symbols_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, symbol) for the symbols that may stand before each interval, each once, without the delimiter."""
        # Short intervals are read; for long ones the whole alphabet is tried.
        size, several = high - low, len(self.alphabet)
        short, long = np.flatnonzero(size <= several), np.flatnonzero(size > several)
        which = np.repeat(short, size[short])
        at = np.arange(len(which)) - np.repeat(np.cumsum(size[short]) - size[short] - low[short], size[short])
        first = (self.earlier[at] < low[which]) & (self.before[at] > 0)
        return (np.concatenate([which[first], np.repeat(long, several - 1)]),
                np.concatenate([self.before[at[first]], np.tile(np.arange(1, several), len(long))]))

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``words``, position in the index) of indexed words one error away that share the last ``exact`` characters."""
        text, sizes = self.symbols(words), np.array([len(w) for w in words], np.int64)
        starts, may_err = np.cumsum(sizes) - sizes, sizes - exact
        # All words advance together, from the back; a state is a word, its characters still to match, and an interval.
        word, rest = np.arange(len(words)), sizes
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.count)
        wrong, found = np.zeros(len(words), bool), [np.empty((2, 0), np.int64)]
        while len(word):
            done = np.flatnonzero(wrong & (rest == 0))
            first, end = self.extend(low[done], high[done], np.zeros(len(done), np.int64))
            found.append(np.stack([word[done], first])[:, first < end])

            right = np.flatnonzero(rest > 0)
            own = text[starts[word] + rest - 1]  # meaningless where nothing is left
            at_fault = np.flatnonzero(~wrong & (rest <= may_err[word]))
            of, symbol = self.symbols_before(low[at_fault], high[at_fault])
            of = at_fault[of]
            differs = (rest[of] == 0) | (own[of] != symbol)
            more, extra = of[differs], symbol[differs]
            replaced, new = more[rest[more] > 0], extra[rest[more] > 0]
            missing = at_fault[rest[at_fault] > 0]

            state = np.concatenate([right, replaced, more, missing])
            used = np.repeat([1, 1, 0, 1], [len(right), len(replaced), len(more), len(missing)])
            n = len(state) - len(missing)
            narrowed = self.extend(low[state[:n]], high[state[:n]], np.concatenate([own[right], new, extra]))
            low, high = np.concatenate([narrowed[0], low[missing]]), np.concatenate([narrowed[1], high[missing]])
            wrong = np.concatenate([wrong[right], np.ones(len(state) - len(right), bool)])
            word, rest = word[state], rest[state] - used
            alive = low < high
            word, rest, low, high, wrong = (x[alive] for x in (word, rest, low, high, wrong))
        pairs = np.unique(np.concatenate(found, 1), axis=1)
        return pairs[0], pairs[1]


def letter_runs(text: str | Column) -> Column:
    """Array of the text's runs of Latin letters, A-Z lower-cased; null for a null text."""
    def lowered(run: Column) -> Column:
        return F.when(F.lower(run) == run, run).otherwise(F.translate(run, ascii_uppercase, ascii_lowercase))

    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0)), lowered)


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Near words of the group's searched words among its indexed ones, which are all from one side."""
    front = not group["side"].iat[0]
    indexed, searched = group[group["exact"].isna()], group[group["exact"].notna()]
    # Keys are read from the half that is matched exactly; the index is read from the back.
    indexed = indexed.assign(mirrored=[k[::-1] for k in indexed["key"]]).sort_values("mirrored")
    mirrored, counts = indexed["mirrored"].tolist(), indexed["n"].to_numpy(np.int64)
    index = SuffixRanks(mirrored)
    words = np.array([w[::-1] for w in mirrored] if front else mirrored, object)
    order = np.empty(len(words), np.int64)
    order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    out = {"word": [], "n_near": [], "form_n": [], "form": []}
    for i in range(0, len(searched), BATCH):
        some = searched.iloc[i:i + BATCH]
        keys = [k[::-1] for k in some["key"]]
        own = some["key"].tolist() if front else keys
        at, near = index.near(keys, some["exact"].to_numpy(np.int64))
        if not front:  # words that share the first half too are found from the front
            new = np.array([not words[v].startswith(own[u][:len(own[u]) // 2]) for u, v in zip(at.tolist(), near.tolist())], bool)
            at, near = at[new], near[new]
        best = np.lexsort((order[near], -counts[near], at))
        found, first, several = np.unique(at[best], return_index=True, return_counts=True)
        forms = near[best][first]
        for name, values in zip(out, ([own[u] for u in found.tolist()], several, counts[forms], words[forms])):
            out[name].extend(values)
    return pd.DataFrame(out).astype({"word": object, "form": object})  # also where there is no row to tell the type from


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per word of ``vocabulary`` (distinct word, n) with near ones: n_near, and the most frequent of them (form, form_n).

    Of equally frequent near words the first in code-point order is taken.
    """
    sides = vocabulary.select(F.lit(0).alias("side"), F.col("word").alias("key"), "n") \
        .unionAll(vocabulary.select(F.lit(1), F.reverse("word"), "n"))
    n_ranges = max(1, -(-2 * vocabulary.count() // INDEX_WORDS))
    ranges = stored(sides.repartitionByRange(n_ranges, "side", "key").withColumn("part", F.spark_partition_id()), "word_ranges")
    # One row for each INDEX_WORDS words.
    firsts = ranges.groupBy("side", "part").agg(F.min("key").alias("key")).orderBy("side", "part").collect()
    begins = [(r["side"], r["key"]) for r in firsts]
    numbers = {(r["side"], r["part"]): i for i, r in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def visited(side: pd.Series, half: pd.Series) -> pd.Series:
        """Numbers of the ranges that may hold words beginning with ``half``."""
        first = [bisect_right(begins, (s, "")) for s in (0, 1)]
        return pd.Series([list(range(max(first[s], bisect_right(begins, (s, h)) - 1), bisect_right(begins, (s, h + "\U0010FFFF"))))
                          for s, h in zip(side, half)])

    @F.pandas_udf("int")
    def number(side: pd.Series, part: pd.Series) -> pd.Series:
        return pd.Series([numbers[x] for x in zip(side, part)], dtype="int32")

    length = F.length("key")
    exact = F.when(F.col("side") == 0, F.floor(length / 2)).otherwise(length - F.floor(length / 2)).cast("int")
    searched = stored(ranges.select("side", "key", exact.alias("exact"))
                      .withColumn("range", F.explode(visited("side", F.substring("key", F.lit(1), F.col("exact"))))), "searched_words")
    shares = F.broadcast(searched.groupBy("range").agg(F.ceil(F.count("*") / SEARCH_WORDS).cast("int").alias("shares")))
    indexed = ranges.withColumn("range", number("side", "part")).join(shares, "range") \
        .select("range", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "side", "key", "n", F.lit(None).cast("int").alias("exact"))
    dealt = searched.join(shares, "range") \
        .select("range", F.pmod(F.xxhash64("key"), "shares").cast("int").alias("share"), "side", "key", F.lit(None).cast("long").alias("n"), "exact")
    found = indexed.unionAll(dealt).groupBy("range", "share").applyInPandas(_search, FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def spelling_variants(occurrences: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words of the column ``word``, one row of which is one occurrence, with the form that each is a variant of.

    Returns word, n (occurrences), n_near (near words), form and form_n (the
    most frequent near word and its occurrences, if it is LEAST_RATIO times as
    frequent; else null), and root (the last word when forms are followed; the
    word itself if it has none).  Null, short and rare words are left out.
    """
    vocabulary = stored(occurrences.filter(F.length(word) >= LEAST_LENGTH).groupBy(F.col(word).alias("word"))
                        .agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT), "vocabulary")
    frequent = F.col("form_n") >= LEAST_RATIO * F.col("n")
    words = stored(vocabulary.join(near_words(vocabulary), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "variants")
    # Counts at least double from form to form, so chains are short; each step doubles the part that is followed.
    roots = words.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return words.join(roots.drop("moved"), "word", "left") \
        .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
