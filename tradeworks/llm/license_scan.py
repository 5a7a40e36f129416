"""Finds licence notices by diagonal voting.

Every two neighbouring words of every text are hashed and joined to the
positions of the same pair in the licence templates.  Hits of one template
whose position in the text minus position in the template agree lie on one
diagonal.  A diagonal that holds all pairs of a template is an exact copy;
diagonals next to each other are merged, so a copy with words added or left
out still gathers its votes.  It is reported when enough of the template is
covered and the words that tell the notice from similar ones, such as the
version, stand in it as in the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Longer notices, which may differ in some words, and their labels.  Words joined by ``_`` tell
#: a notice from similar ones and must stand together.
NOTICES = {
    "licensed under the apache license version_2 0": "apache-2.0",
    "licensed under the apache license version_1_1": "apache-1.1",
    "licensed under the apache license version_1_0": "apache-1.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla_public license": "mpl",
} | {
    f"this work is licensed under {name} public {sign}{version}": f"{label}-{version.replace('_', '.') if '_' in version else version + '.0'}"
    for name, label, versions in (("the gnu_general", "gpl", "123"), ("the_general", "gpl", "123"),
                                  ("the gnu_lesser general", "lgpl", ("2_1", "3")), ("the gnu_affero general", "agpl", "3"))
    for version in versions for sign in ("license version_", "license_v")
} | {
    f"licensed under cc by_{terms}_{then}": f"cc-by-{terms.replace('_', '-')}"
    for terms in ("nc", "sa", "nd", "nc_sa", "nc_nd") for then in ("1", "2", "3", "4", "version", "license")
}

#: Everything but ASCII letters and digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals this close belong to one copy with words added or missing.
NEIGHBOURS = 3


def _templates(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            words = text.replace("_", " ").split()
            parts = [len(part.split("_")) for part in text.split()]
            ends = {sum(parts[:i + 1]) - 1 for i in range(len(parts))}
            needed = [i for i in range(len(words) - 1) if i not in ends]
            if len(words) < 2:
                raise ValueError(f"a template needs two words: {text!r}")
            rows += [(f"{int(exact)} {text}", label, exact, len(words), needed, i, words[i], words[i + 1])
                     for i in range(len(words) - 1)]
    known = spark.createDataFrame(rows, "template string, label string, exact boolean, width int, needed array<int>, at int, a string, b string")
    return known.withColumn("gram", F.xxhash64("a", "b"))


def license_notices(documents: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                    coverage: float = 0.75) -> DataFrame:
    """Licence notices of every text: one row per input row.

    Takes doc_id and text; other columns are ignored.  A-Z are lower-cased.
    Returns doc_id, n_words, n_base (places where one of ``phrases`` stands
    exactly), first_word and last_word (least and largest start of those),
    base_labels, labels (also those of ``notices`` that are covered by
    ``coverage`` or more and have the words that tell them apart), both distinct, sorted and comma-joined, and score
    (best coverage of any template, 0 to 1).  Texts without notices have
    counts of 0, null starts and empty labels; a null text is empty.
    """
    spark = documents.sparkSession
    templates = _templates(spark, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    # Binding the words to a lambda variable splits each text once. Ahead of the pairs stands the number of words.
    grams = F.transform(F.array(words), lambda ws: F.concat(
        F.array(F.size(ws).cast("long")), F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1)))))[0]
    grams = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), grams.alias("grams")) \
        .select("doc_id", "row", F.posexplode("grams").alias("pos", "gram"))
    # The templates are the two constants above: some hundred rows.
    hits = grams.join(F.broadcast(templates.select("gram", "template", "label", "exact", "width", "needed", "at")), "gram", "left") \
        .filter("template IS NOT NULL OR pos = 0")
    diagonals = hits.withColumn("diagonal", F.when(F.col("pos") > 0, F.col("pos") - 1 - F.col("at"))) \
        .withColumn("n_words", F.when(F.col("pos") == 0, F.col("gram"))) \
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "width", "needed", "diagonal") \
        .agg(F.collect_set("at").alias("voted"))

    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_template)
    merged = diagonals.withColumn("copy", F.sum(F.when(gap <= NEIGHBOURS, 0).otherwise(1)).over(by_template)) \
        .withColumn("whole", F.size("voted") == F.col("width") - 1)
    spans = merged.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "width", "needed", "copy") \
        .agg(F.array_distinct(F.flatten(F.collect_list("voted"))).alias("voted"),
             F.count_if("whole").alias("places"),
             F.min(F.when(F.col("whole"), F.col("diagonal"))).alias("first"),
             F.max(F.when(F.col("whole"), F.col("diagonal"))).alias("last"))
    covered = F.size("voted") / (F.col("width") - 1)
    verified = F.size(F.array_except("needed", "voted")) == 0
    base = F.col("exact") & (F.col("places") > 0)
    found = base | ~F.col("exact") & (covered >= coverage) & verified

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(base, F.col("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("last"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.least(covered, F.lit(1.0)))), F.max(covered) / 2, F.lit(0.0)).alias("score")) \
        .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                "base_labels", "labels", "score")
