"""Token ids of a corpus in compressed blocks that can be decoded from any document on.

Documents are laid out in id order and encoded to 16-bit ids.  Each block of
documents is compressed by Re-Pair: the pairs of neighbouring symbols that
occur most become new symbols, again and again, until no pair pays for its
rule.  A block stores its rules, the expanded length of every rule, its
symbols, and for each document its first symbol and length, so one document is
decoded without touching the others.

One row of the files is one block:

==============  ================================================================
part, block     position: range of ids, then block within the range
part_start      ids of this part before the block
doc_ids         documents of the block, in order
lengths         ids of each document, end id included
first_symbols   where each document begins in ``symbols``
rules           pairs of unsigned 16-bit symbols; rule r defines symbol base + r
rule_lengths    ids that each rule expands to, unsigned 32-bit
symbols         unsigned 16-bit symbols
==============  ================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.llm.byte_level import SPLIT_SINGLE, TOUCHING_SPACES, load_encoding

SCHEMA = ("part int, block int, part_start long, doc_ids array<long>, lengths array<long>, "
          "first_symbols array<long>, rules binary, rule_lengths binary, symbols binary")
#: Ids after which a block is closed.  A longer document has a block to itself.
BLOCK_IDS = 1_000_000
#: Most rules that one pass adds, and uses from which a rule saves more than it takes (two symbols and a length).
RULES_PER_PASS, LEAST_USES = 4000, 5


class TextEncoder:
    """Encodes texts with a byte-level BPE file."""

    def __init__(self, tokenizer_file: str):
        self.any_text = load_encoding(tokenizer_file)
        self.single_spaces = load_encoding(tokenizer_file, SPLIT_SINGLE)
        self.base = self.any_text.n_vocab
        if self.base > 60_000:
            raise ValueError("blocks hold 16-bit symbols; the vocabulary leaves no room for rules")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 16-bit integers."""
        encoding = self.any_text if TOUCHING_SPACES.search(text) else self.single_spaces
        return encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint16)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def compress(ids: np.ndarray, starts: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols, first symbol of each document).

    Every pass counts all neighbouring pairs and replaces the most frequent
    ones together, left to right, until no pair pays for its rule or the 16-bit
    symbols run out; no pair spans two documents.
    """
    rules = [np.empty((0, 2), np.uint16)]
    symbols, n_rules = ids, 0
    first = np.zeros(len(ids) + 1, bool)
    first[starts] = True
    first = first[:-1]
    while True:
        room = min(RULES_PER_PASS, 65_536 - base - n_rules)
        if len(symbols) < 2 or room <= 0:
            break
        pairs = symbols[:-1].astype(np.uint32) << 16 | symbols[1:]
        inside = ~first[1:]
        ordered = np.sort(pairs[inside])
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        uses = np.diff(edges)
        often = np.flatnonzero(uses >= LEAST_USES)
        if not len(often):
            break
        often = often[np.argsort(-uses[often], kind="stable")[:room]]
        chosen = np.sort(ordered[edges[often]])
        left, row = np.unique(chosen >> 16, return_inverse=True)
        right, column = np.unique(chosen & 0xFFFF, return_inverse=True)
        # Symbols that begin or end no chosen pair share the table's last row and column, which stay empty.
        width = len(right) + 1
        rows, columns = np.full(65_536, len(left) * width, np.int32), np.full(65_536, len(right), np.int32)
        rows[left], columns[right] = np.arange(len(left)) * width, np.arange(len(right))
        table = np.full((len(left) + 1) * width, -1, np.int16)
        table[row * width + column] = np.arange(len(chosen))
        rank = table.take(rows.take(symbols[:-1]) + columns.take(symbols[1:]))
        at = np.flatnonzero((rank >= 0) & inside)
        rank = rank[at]
        # Of matches that overlap, every other one is replaced, from the left.
        runs = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1, [True])))
        keep = np.flatnonzero((np.arange(len(at)) - np.repeat(runs[:-1], np.diff(runs))) & 1 == 0)
        at, rank = at.take(keep), rank.take(keep)
        symbols = symbols.copy()
        symbols[at] = base + n_rules + rank.astype(np.int32)
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        stays = np.flatnonzero(stays)
        symbols, first = symbols.take(stays), first.take(stays)
        rules.append(np.stack([chosen >> 16, chosen & 0xFFFF], 1).astype(np.uint16))
        n_rules += len(chosen)
    return np.concatenate(rules), symbols, np.flatnonzero(first)


def _expansions(rules: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every symbol the start and length of its ids in one flat array."""
    parts: list[list[int]] = []
    for a, b in rules.tolist():
        parts.append((parts[a - base] if a >= base else [a]) + (parts[b - base] if b >= base else [b]))
    lengths = np.concatenate([np.ones(base, np.int64), np.array([len(p) for p in parts], np.int64)])
    flat = np.concatenate([np.arange(base, dtype=np.uint16), np.array([i for p in parts for i in p], np.uint16)])
    return np.cumsum(lengths) - lengths, lengths, flat


def decompress(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    starts, lengths, flat = _expansions(rules, base)
    size = lengths[symbols]
    shift = starts[symbols] - (np.cumsum(size) - size)
    return flat[np.repeat(shift, size) + np.arange(int(size.sum()))]


def decompress_range(symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray, base: int, start: int, stop: int) -> list[int]:
    """Ids ``start`` to ``stop`` (exclusive) of what ``symbols`` stand for; only rules within this range are expanded."""
    sizes = np.where(symbols < base, 1, rule_lengths[np.maximum(symbols.astype(np.int64) - base, 0)])
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop)
    at = int(ends[first] - sizes[first]) if first < len(ends) else stop
    ids, open_ = [], symbols[first:last + 1][::-1].tolist()
    while open_ and at < stop:
        symbol = open_.pop()
        size = 1 if symbol < base else int(rule_lengths[symbol - base])
        if at + size <= start:
            at += size
        elif symbol < base:
            ids.append(symbol)
            at += 1
        else:
            open_ += rules[symbol - base][::-1].tolist()
    return ids


def _block(part: int, number: int, start: int, docs: list[int], texts: list[bytes], base: int) -> dict:
    ids = np.frombuffer(b"".join(texts), np.uint16)
    lengths = np.array([len(t) // 2 for t in texts], np.int64)
    rules, symbols, first = compress(ids, np.cumsum(lengths) - lengths, base)
    return {"part": part, "block": number, "part_start": start, "doc_ids": docs, "lengths": lengths,
            "first_symbols": first, "rules": rules.astype("<u2").tobytes(),
            "rule_lengths": _expansions(rules, base)[1][base:].astype("<u4").tobytes(),
            "symbols": symbols.astype("<u2").tobytes()}


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode ``documents`` (doc_id, text) in ascending doc_id order to block files under ``path``.

    Every document ends with ``end_id``; a null text is empty.  Rows without
    doc_id come first; rows that share a doc_id stay separate, ordered by text.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint16).tobytes()
        docs, texts, size, start, number = [], [], 0, 0, 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                docs.append(None if pd.isna(doc) else int(doc))
                texts.append(encoder.encode(text or "").tobytes() + end)
                size += len(texts[-1]) // 2
                if size >= BLOCK_IDS:
                    yield pd.DataFrame([_block(part, number, start, docs, texts, encoder.base)])
                    start, number = start + size, number + 1
                    docs, texts, size = [], [], 0
        if docs:
            yield pd.DataFrame([_block(part, number, start, docs, texts, encoder.base)])

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
                       .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, tokenizer_file: str) -> DataFrame:
    """Decode the block files: per document doc_id, start (ids before it), n_tokens, ids_crc32 and part.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = _encoder(tokenizer_file).base
        for batch in batches:
            for row in batch.itertuples():
                rules = np.frombuffer(row.rules, "<u2").reshape(-1, 2)
                ids = decompress(np.frombuffer(row.symbols, "<u2"), rules, base).astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                                    "part": row.part, "within": row.part_start + starts, "n_tokens": row.lengths,
                                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row per part, and there are no more parts than write tasks.
    parts = blocks.select("part", F.explode("lengths").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    documents = blocks.mapInPandas(decoded, "doc_id long, part int, within long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(offsets), "part") \
                    .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def read_token_ranges(spark: SparkSession, path: str, tokenizer_file: str, wanted: DataFrame) -> DataFrame:
    """Ids ``first`` to ``last`` (exclusive, from 0 in the document) of the documents in ``wanted`` (doc_id, first, last).

    Returns doc_id, first, last and ids, cut at the document's end.  Only the
    symbols of a document and its block's rules are read into Python.  Unknown
    documents and null ranges give no row; a doc_id stored or asked for
    repeatedly gives a row for each combination.
    """
    base = load_encoding(tokenizer_file).n_vocab

    @F.pandas_udf("array<int>")
    def ids(symbols: pd.Series, rules: pd.Series, rule_lengths: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([decompress_range(np.frombuffer(s, "<u2"), np.frombuffer(r, "<u2").reshape(-1, 2), np.frombuffer(n, "<u4"), base, a, b)
                          for s, r, n, a, b in zip(symbols, rules, rule_lengths, first, last)])

    blocks = spark.read.schema(SCHEMA).parquet(path)
    places = blocks.select("part", "block", "lengths", "first_symbols", F.octet_length("symbols").alias("bytes"), F.posexplode("doc_ids").alias("i", "doc_id"))
    begin, end = F.get("first_symbols", F.col("i")), F.coalesce(F.get("first_symbols", F.col("i") + 1), F.col("bytes") / 2)
    places = places.select("part", "block", "doc_id", F.get("lengths", F.col("i")).alias("length"), begin.alias("begin"), end.cast("long").alias("end"))
    asked = wanted.filter("first is not null and last is not null").select("doc_id", F.greatest("first", F.lit(0)).alias("first"), "last")
    found = places.join(asked, "doc_id").join(blocks.select("part", "block", "rules", "rule_lengths", "symbols"), ["part", "block"])
    own = F.expr("substring(symbols, cast(2 * begin + 1 as int), cast(2 * (end - begin) as int))")
    return found.select("doc_id", "first", "last", ids(own, "rules", "rule_lengths", "first", F.least("last", "length")).alias("ids"))
