"""Aligns the tokens of two tokenizers on a corpus, as needed to move embeddings or distributions between models.

Texts are deduplicated by their full text; each distinct one is tokenized and
aligned once, and counts with its number of copies.  Tokens are compared by
their bytes: where both tokenizers end a token, a group ends, and two tokens
are linked where their bytes overlap.  How often two token ids are linked in
the whole corpus then says how well each link of a text agrees with the rest.

The first tokenizer is a byte-level BPE read with a space before the text, the
second a byte-fallback BPE that adds this space itself.  Both start a token at
a single space before a word, so words align independently and each task
aligns a word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.byte_level import UNSURE_SPACE, load_encoding
from tradeworks.llm.shared import stored

#: Characters of words that a task remembers (about 35 bytes each with what is kept for them), and the longest word remembered.
REMEMBERED_CHARS, LONGEST_REMEMBERED = 8_000_000, 100
#: Rows up to which linked id pairs are sent to every task; beyond it Spark joins them by a shuffle.
BROADCAST_PAIRS = 4_000_000
#: A text is sent to every task in the last join if one in this many documents is a copy of it.
FREQUENT_SHARE = 1_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Aligner:
    """Aligns texts under ``byte_level_file`` (tokenizers) and ``piece_file`` (sentencepiece)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.a = load_encoding(byte_level_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.bytes_b = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        #: Ids as text with the mark after them: a within and at the end of its part of a group, then b.
        self.written = [f"{i}{mark}" for ids, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for mark in marks for i in range(len(ids))]
        self.written_sizes = np.array(list(map(len, self.written)))
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}
        self.chars = 0

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _align(self, words: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        """Groups, linked pairs and token counts of each word with a space before it; None where the bytes differ."""
        text = " ".join(words)
        ids_a, ids_b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        want = (" " + text).encode()
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != want or b"".join(map(self.bytes_b.__getitem__, ids_b)) != want:
            return [None] if len(words) == 1 else [self._align([w])[0] for w in words]
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        first = np.searchsorted(ends_b, ends_a - self.sizes_a[a], "right")
        last = np.searchsorted(ends_b, ends_a)
        links = last - first + 1
        link_ends = np.cumsum(links)
        linked = b[np.arange(link_ends[-1]) + np.repeat(first - link_ends + links, links)]
        pairs = (np.repeat(a, links) * len(self.bytes_b) + linked).tobytes()

        both = ends_a[ends_b[last] == ends_a]
        last_a, last_b = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)
        # The groups as text: every token with what follows it, first the group's tokens of a and then those of b.
        n, m = len(self.bytes_a), len(self.bytes_b)
        a[last_a] += n
        b[last_b] += m
        group = np.concatenate([np.searchsorted(both, ends_a) * 2, np.searchsorted(both, ends_b) * 2 + 1])
        order = np.concatenate([a, b + 2 * n])[np.argsort(group, kind="stable")]
        written = "".join(map(self.written.__getitem__, order.tolist()))
        # A word ends where a group does.
        last = np.searchsorted(both, np.cumsum([len(w.encode()) + 1 for w in words]))
        until = np.cumsum(self.written_sizes[order])[last_a[last] + last_b[last] + 1]
        cuts = zip(until.tolist(), (8 * link_ends[last_a[last]]).tolist(), last_a[last].tolist(), last_b[last].tolist())
        aligned, start, link, i, j = [], 0, 0, -1, -1
        for end, link_end, k, m in cuts:
            aligned.append((written[start:end], pairs[link:link_end], k - i, m - j))
            start, link, i, j = end, link_end, k, m
        return aligned

    def align(self, texts: list[str]) -> list[tuple[str, np.ndarray, int, int] | None]:
        """Groups, linked pairs (id of a times b's vocabulary plus id of b), and numbers of tokens of each text.

        None for empty texts and those that one of the tokenizers doesn't give back.
        """
        if self.chars > REMEMBERED_CHARS:
            self.known.clear()
            self.chars = 0
        split = [[t] if UNSURE_SPACE.search(t) else t.split(" ") for t in texts]
        new = list(set().union(*split).difference(self.known))
        passing, together, size = [], [], 0
        for word in new:
            if len(word) > LONGEST_REMEMBERED or word[:1].isspace():
                self.known[word] = self._align([word])[0]
                passing.append(word)
                continue
            together.append(word)
            self.chars += len(word) + 10
            if len(together) == 200:
                self.known.update(zip(together, self._align(together)))
                together = []
        if together:
            self.known.update(zip(together, self._align(together)))
        found = []
        for text, words in zip(texts, split):
            parts = list(map(self.known.__getitem__, words))
            if not text or None in parts:
                found.append(None)
                continue
            groups, pairs, n_a, n_b = zip(*parts)
            found.append(("".join(groups)[:-1], np.frombuffer(b"".join(pairs), np.int64), sum(n_a), sum(n_b)))
        for word in passing:
            del self.known[word]
        return found


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def aligned_texts(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align each distinct ``text`` once.

    Returns its SHA-256 (``digest``), ``copies``, n_a, n_b, n_groups, n_links,
    groups_sha256, and its distinct linked ``pairs`` with how often each is
    linked (``links``).  Texts without tokens are left out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        for batch in batches:
            for i in range(0, len(batch), 128):
                some = batch.slice(i, 128)
                found = aligner.align(some.column("text").to_pylist())
                some = some.filter(pa.array([f is not None for f in found]))
                found = [f for f in found if f is not None]
                counted = [np.unique(pairs, return_counts=True) for _, pairs, _, _ in found]
                offsets = pa.array(np.cumsum([0, *(len(p) for p, _ in counted)]), pa.int32())
                pairs, links = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*counted) if counted else ([], [])))
                yield pa.RecordBatch.from_arrays([
                    some.column("digest"), some.column("copies"), pa.array([f[2] for f in found], pa.int64()),
                    pa.array([f[3] for f in found], pa.int64()), pa.array([f[0].count(";") + 1 for f in found], pa.int64()),
                    pa.array([len(f[1]) for f in found], pa.int64()),
                    pa.array([hashlib.sha256(f[0].encode()).hexdigest() for f in found], pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs.astype(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(links.astype(np.int32)))],
                    ["digest", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])

    texts = documents.filter(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select("text", _digest("text").alias("digest"), "copies").mapInArrow(
        align, "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<int>")


def _digest(text: str) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def linked_pairs(texts: DataFrame, n_pieces: int) -> DataFrame:
    """Per pair of token ids (a, b): count, its links in the whole corpus, and best, whether b has no more frequent pair."""
    each = texts.select("copies", F.explode(F.arrays_zip("pairs", "links")).alias("p"))
    counts = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum(F.col("copies") * F.col("p.links")).alias("count"))
    counts = counts.select("pair", F.floor(F.col("pair") / n_pieces).cast("int").alias("a"), (F.col("pair") % n_pieces).cast("int").alias("b"), "count")
    counts = stored(counts, "token_pairs")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # at most one row for each token id
    return counts.join(F.broadcast(most), "b").select("pair", "a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def token_alignment(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of each document (doc_id, text) align under two tokenizers, and how usual its links are.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (linked tokens),
    n_best (links as frequent in the corpus as any of their second token),
    count_sum (sum of the links' corpus counts) and groups_sha256 (digest of
    ``a1,a2|b1;a3|b2``).  Null and empty texts, and texts that one of the
    tokenizers doesn't give back byte for byte, have zeros and ''.  Each row of
    ``documents`` gives a row.
    """
    documents = documents.select("doc_id", "text")
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    texts = stored(aligned_texts(documents, byte_level_file, piece_file), "aligned_texts")
    pairs = stored(linked_pairs(texts, n_pieces), "linked_pairs")
    usual = pairs.select("pair", "count", "best")
    usual = F.broadcast(usual) if pairs.count() <= BROADCAST_PAIRS else usual
    each = texts.select("digest", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("digest", F.col("p.pairs").alias("pair"), "p.links")
    sums = each.join(usual, "pair").groupBy("digest").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                                          F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    measured = stored(texts.drop("pairs", "links").join(sums, "digest"), "text_measures")

    # A text with very many copies would bring them all to one task: such texts are few and go to the documents instead.
    frequent = F.broadcast(measured.filter(F.col("copies") * FREQUENT_SHARE > documents.count()))
    keyed = documents.select("doc_id", _digest("text").alias("digest"))
    rest = keyed.join(frequent.select("digest"), "digest", "left_anti").join(measured, "digest", "left")
    return keyed.join(frequent, "digest").select("doc_id", *MEASURES, "groups_sha256") \
        .unionAll(rest.select("doc_id", *(F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
