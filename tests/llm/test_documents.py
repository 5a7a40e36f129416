"""Corpus operators on small made-up texts, against direct computations."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeworks.llm import (decontaminate, jobs, license_scan, near_dedup, packing, pii, token_counts, token_files, toxicity,
                            url_filter)
from tradeworks.llm.components import connected_components
from tradeworks.llm.shared import shingles

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
#: Made up for the test: nulls, odd spaces, unknown characters, control characters and special strings.
ODD_TEXTS = [None, "", " ", "  a  b\t c ", "\n\n x \n", "<s> </s> <|endoftext|>b", "日本語 テスト😀 \u3000x", "\x00a\x1c b\x1c",
             "don't we'll  's", "▁▁ a▁b", "x" * 3000, "a\u00a0b \u00a0 c", "É é É"]


def _documents(spark, texts):
    rows = [(i, t, "source") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def _near_texts():
    draw = random.Random(5)
    base = [[f"w{draw.randrange(10_000)}" for _ in range(draw.choice((3, 40, 150)))] for _ in range(12)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(words)
            for _ in range(min(edits, len(copy))):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(10_000)}"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_match_brute_force(spark):
    texts = [*_near_texts(), *ODD_TEXTS, "One TWO three", "one two  three"]
    sets = [set(shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in found] == \
        [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_full_buckets_of_short_texts_are_compared_in_small_blocks(spark):
    members = spark.range(9_000).select(F.lit(1).alias("band"), F.col("id").alias("doc_id"), F.col("id").alias("component"))
    sets = spark.range(9_000).select(F.col("id").alias("doc_id"), F.array(F.col("id"), F.lit(-1).cast("long")).alias("items"))
    tasks = near_dedup._block_pairs(members, sets).groupBy("low", "high", "block").count().collect()
    assert max(r["count"] for r in tasks) < 1.1 * near_dedup.BLOCK_DOCUMENTS
    size = {r["block"]: r["count"] for r in tasks}
    assert sum(size.values()) == 9_000
    assert {(r["low"], r["high"]) for r in tasks} == {(a, b) for a in size for b in size if a <= b}


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == 3 and all(r["kept"] for r in found)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("node"), (F.col("id") + 1).alias("near")).repartition(7)
    found = connected_components(chain).collect()
    assert {r["node"] for r in found} == set(range(1, 301)) and {r["component"] for r in found} == {0}


def test_url_rules_and_reputation(spark):
    urls = ["https://a.Example.org/es/1?x", "http://example.org/en/12#t", "http://b.org/", "x://c.com/de/", "no url", None,
            "http://bad.net/1", "http://good.net", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate([*urls, *["http://bad.net/x"] * 60, *["http://good.net/x"] * 60])), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i >= len(urls) + 60) for i in range(len(urls), len(urls) + 120)], "page_id long, good boolean")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, outcomes).filter(F.col("page_id") < len(urls)).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("b.org", "/", "org/", "allow"), ("c.com", "/de/", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.net", "/1", None, "block"), ("good.net", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow")]


def test_toxicity_learns_insults_but_not_the_insulted(spark):
    """Made-up sentences in which one group is mostly named with an insult."""
    draw = random.Random(1)
    rows = []
    for i in range(600):
        filler = " ".join(f"word{draw.randrange(200)}" for _ in range(12))
        toxic = int(i % 4 == 0)
        who = "immigrants" if draw.random() < (0.9 if toxic else 0.05) else ""
        rows.append((f"{filler} {who} {draw.choice(('rotters', 'rotten', 'rottish')) if toxic else ''}", toxic))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    fair, plain = toxicity.fit_toxicity(labelled), toxicity.fit_toxicity(labelled, fairness=0.0)
    assert all((fair.score(t) >= 0.5) == bool(y) for t, y in rows)
    assert fair.score("a word7 about immigrants") < min(0.2, plain.score("a word7 about immigrants"))
    scored = toxicity.score_toxicity(_documents(spark, ODD_TEXTS), fair).collect()
    assert all(0 <= r["score"] < 0.5 for r in scored)
    assert toxicity.fit_toxicity(labelled.limit(0)).score("x") == pytest.approx(0.5)


def test_benchmark_items_inside_documents(spark):
    item = " ".join(f"q{i}" for i in range(40))
    edited = item.replace("q7 ", "other ")
    half = " ".join(f"q{i}" for i in range(22))
    filler = " ".join(f"z{i}" for i in range(4000))
    docs = _documents(spark, [f"{filler} {item.upper()}! {filler}", f"{filler} {edited}", f"{filler} {half}", filler, "Tiny, item", *ODD_TEXTS])
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, "?"), (4, None)], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1), (4, 2)}
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


@needs_tokenizers
def test_token_counts_match_the_library(spark):
    import sentencepiece
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = [*ODD_TEXTS, *_near_texts()]
    found = token_counts.token_counts(_documents(spark, texts), model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [r["n_tokens"] for r in found] == [len(library.encode(t or "")) for t in texts]


@needs_tokenizers
def test_token_files_give_back_every_id(spark, tmp_path):
    from tokenizers import Tokenizer
    model = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = [*_near_texts(), *ODD_TEXTS]
    token_files.write_token_files(_documents(spark, texts).repartition(5), model, f"{tmp_path}/ids")
    found = token_files.read_token_files(spark, f"{tmp_path}/ids", model).orderBy("doc_id").collect()
    ids = [[*e.ids, 2] for e in Tokenizer.from_file(model).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    start = 0
    for row, want in zip(found, ids, strict=True):
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    draw = random.Random(3)
    ranges = [(i, draw.randint(-1, len(w)), draw.randint(0, len(w) + 3)) for i, w in enumerate(ids) for _ in range(3)] + [(10_000, 0, 5), (1, None, 2)]
    asked = spark.createDataFrame(ranges, "doc_id long, first int, last int")
    parts = token_files.read_token_ranges(spark, f"{tmp_path}/ids", model, asked).collect()
    assert len(parts) == 3 * len(ids)
    assert all(r["ids"] == ids[r["doc_id"]][r["first"]:max(r["last"], r["first"])] for r in parts)


@needs_tokenizers
def test_single_spaced_texts_are_encoded_without_look_ahead():
    """Made-up texts of odd signs; only those in which white space touches need the slower pattern."""
    from tokenizers import Tokenizer
    model = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    encoder, library, draw = token_files.TextEncoder(model), Tokenizer.from_file(model), random.Random(6)
    parts = [" ", "\n", "\x1c", "\u3000", "\u200b", "word", "É", "'s", "'", "12", "²", "😀", ".", "<|endoftext|>"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    touching = [t for t in texts if any(a.isspace() and b.isspace() for a, b in zip(t, t[1:]))]
    assert 500 < len(touching) < 2500
    for text in touching:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text
    encoder.any_text = None
    for text in set(texts).difference(touching):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pair_replacement_stops_only_when_no_pair_pays():
    draw = np.random.default_rng(1)
    passages = [draw.integers(0, 300, 40) for _ in range(30)]
    ids = np.concatenate([passages[i] for i in draw.integers(0, 30, 3000)]).astype(np.uint16)
    starts = np.arange(0, len(ids), 1000)
    rules, symbols, first = token_files.compress(ids, starts, 50_257)
    assert (token_files.decompress(symbols, rules, 50_257) == ids).all()
    pairs = np.setdiff1d(np.arange(len(symbols) - 1), first - 1)
    _, uses = np.unique(np.stack([symbols[pairs], symbols[pairs + 1]]), axis=1, return_counts=True)
    assert uses.max() < token_files.LEAST_USES and len(symbols) < len(ids) / 20


def test_packing_keeps_conflicts_apart_and_loses_nothing(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice((None, 0, 10, 300, 700, 2500)), "hot" if i % 3 == 0 else f"s{i % 11}", i % 50 if i % 2 else None) for i in range(900)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, length int, source string, cluster long"), 1000, 2).toPandas()
    assert found.groupby("doc_id").length.sum().to_dict() == {i: n or 0 for i, n, _, _ in rows}
    about = {r[0]: r for r in rows}
    for _, placed in found.dropna(subset="bin").groupby(["shard", "bin"]):
        placed = placed.sort_values("offset")
        ends = (placed.offset + placed.length).tolist()
        assert ends[-1] <= 1000 and all(a <= b for a, b in zip(ends, placed.offset[1:]))
        clusters = [about[d][3] for d in placed.doc_id if about[d][3] is not None]
        assert len(clusters) == len(set(clusters))
        assert max(placed.doc_id.map(lambda d: about[d][2]).value_counts()) <= 2


def test_licence_phrases_match_a_direct_search(spark):
    texts = [*ODD_TEXTS, "CC-BY cc by\nAll rights reserved. all rights, reserved", "the GNU General Public License cc general public license",
             "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"]
    phrases = {tuple(p.split()): label for p, label in license_scan.PHRASES.items()}
    found = license_scan.license_notices(_documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(places), ",".join(sorted({n for _, n in places})))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[-1]["labels"] == "mit" and found[-1]["n_base"] == 0


def test_licence_notices_are_told_apart_by_version_and_terms(spark):
    gnu = "This work is licensed under the GNU"
    texts = {f"{gnu} General Public License version 2": "gpl,gpl-2.0", f"{gnu} General Public License, version 3.": "gpl,gpl-3.0",
             f"{gnu} General Public License v3": "gpl,gpl-3.0", f"{gnu} General Public License": "gpl",
             f"{gnu} Lesser General Public License version 2.1": "gpl,lgpl-2.1",
             "Licensed under CC BY-NC 3.0": "cc-by,cc-by-nc", "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
             "Licensed under CC BY 4.0": "cc-by", "Licensed under the Apache License, Version 1.1": "apache-1.1",
             "Licensed under the Apache License, Version 2.0": "apache-2.0",
             "This Source Code Form is subject to the terms of the Eclipse Public License": ""}
    found = license_scan.license_notices(_documents(spark, list(texts))).orderBy("doc_id").collect()
    assert {t: r["labels"] for t, r in zip(texts, found, strict=True)} == texts


def test_personal_data_patterns_and_repeated_mentions():
    """Made-up addresses and numbers."""
    text = "Mail jo.9@mail.example or call +1 (826) 555-4081. Card 4111 1111 1111 1111, host 10.0.0.1; jo.9 wrote 12 lines."
    base = pii.pattern_spans(text)
    assert [(pii.KINDS[k], text[s:e]) for k, s, e in base] == [
        ("email", "jo.9@mail.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (826) 555-4081")]
    sample = [text.partition(";")[0].replace("9", str(i)) + f" In {1900 + i} there were {i} more." for i in range(10, 60)]
    field = pii.fit_field(pii.build_graph([(t, pii._tokens(t, pii.pattern_spans(t))) for t in sample]))
    (found, spans), (_, none) = pii.find_spans([text, "In 2024 there were 12 lines."], field)
    assert found == base and [text[s:e] for _, s, e in set(spans) - set(base)] == ["jo.9"] and none == []


def test_personal_data_without_a_match_and_repeated_user_names():
    """Made-up addresses and numbers."""
    field = pii.fit_texts([f"Mail j{chr(97 + i % 26)}.{i}@mail{i}.example or call +1 (8{i}) 555-40{i}. In {1900 + i} there were {i} more, "
                           f"version {i % 7}.0. Key A{i}B{i}CD." for i in range(10, 90)])
    texts = ["Call (826) 555-4081 on 2024-01-15.", "Ask anna.berg@firm for 12 copies.", "In 2024 there were 12 lines.",
             "Write to anna.berg@firm.example or info@firm.example. For more info ask anna.berg, or Anna.Berg's team."]
    added = [[t[s:e] for _, s, e in spans if (_, s, e) not in base] for t, (base, spans) in zip(texts, pii.find_spans(texts, field))]
    assert added == [["(826) 555-4081"], ["anna.berg@firm"], [], ["anna.berg", "Anna.Berg"]]


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """Made-up addresses and numbers; several of one kind, and kinds that are missing."""
    texts = ["Mail jo@mail.example, al@mail.example or al@web.example.", "Hosts 10.0.0.1 and 10.0.0.2; call +1 (826) 555-4081.",
             "Card 4111 1111 1111 1111.", "Call +1 (826) 555-4081, +1 (826) 555-4082 or +1 (826) 555-4083.", None]
    _documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert [tuple(r) for r in found] == [(3, 0, 0, 0), (0, 2, 0, 1), (0, 0, 1, 0), (0, 0, 0, 3), (0, 0, 0, 0)]


def test_pipeline_filters_and_keeps_clean_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count(), name
