"""License scan: names of licenses, and notices found by diagonal voting.

Every window of ``GRAM`` words of every document is hashed and joined with the windows
of known notices. A match of document position p with notice position t votes for the
diagonal ``p - t``. A copied notice puts all its votes on one diagonal, or on a few
neighbouring ones where words were added or left out, so neighbouring diagonals are
merged. A merged span counts once the share of the notice's words that its matching
windows cover reaches ``MIN_COVER``; equal windows mean equal words. Short notices must be covered whole, or "under the
MIT Press" would count as a license. So must those of the Creative Commons licenses, which
differ in single words.

Beside the notices, every paragraph of each license is looked for by itself, so a text
that quotes only conditions, grants or the warranty clause is found too. The Creative
Commons licenses share most of their paragraphs, which have the label ``cc``.

The notices are a short fixed table, so it is broadcast, and only matching windows are
shuffled. Beside the votes, the places where a license's name stands are listed exactly.

Defined cases: NULL and empty texts have no words, no places and score 0. Repeated rows
are reported one by one. A notice that stands in a text twice is reported as two spans.
"""

from __future__ import annotations

from itertools import product
from pkgutil import get_data

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.sources.feeds import read_table

GRAM = 4
MAX_SHIFT = 8  # words that may be added or missing between two matches of one span
MIN_COVER = 0.6
SHORT = 10  # notices of fewer words must be covered whole: one other word can name something else

#: The label that each name of a license stands for.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences and short forms of common notices, as (label, text).
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    ("mit", "under the MIT License"),
    ("mit", "under the MIT Licence"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("mpl", "under the Mozilla Public License"),
    ("mpl", "the terms of the Mozilla Public License"),
    ("mpl", "SPDX-License-Identifier: MPL"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
)

#: The elements of each Creative Commons license, by label, and the ways to write them out.
CREATIVE_COMMONS = {"cc-by": "", "cc-by-sa": "sa", "cc-by-nc": "nc", "cc-by-nd": "nd",
                    "cc-by-nc-sa": "nc sa", "cc-by-nc-nd": "nc nd"}
ELEMENTS = {"sa": ("ShareAlike", "Share Alike"), "nc": ("NonCommercial", "Non-Commercial"),
            "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs")}
VERSIONS = ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0")


def creative_commons_notices() -> list[tuple[str, str]]:
    """(label, text) of the ways to name each Creative Commons license: in short, in full and by its address."""
    out = []
    for label, elements in CREATIVE_COMMONS.items():
        short = label.removeprefix("cc-")
        full = [" ".join(("Attribution", *parts)) for parts in product(*(ELEMENTS[e] for e in elements.split()))]
        for end in (*VERSIONS, "license", "licence"):
            out += [(label, f"Creative Commons {name} {end}") for name in (*full, short)]
        out += [(label, f"{start} {short} {version}") for version in VERSIONS
                for start in ("CC", "creativecommons.org/licenses/")]
        out += [(label, f"under {article} CC {short} {word}") for article in ("a", "the") for word in ("license", "licence")]
    return out


def license_paragraphs() -> list[tuple[str, str]]:
    """(label, text) of the paragraphs of each license; headings are left out, as other texts have them too."""
    lines = get_data(__package__, "license_paragraphs.tsv").decode().splitlines()
    return [tuple(line.split("\t")) for line in lines]


def all_notices() -> list[tuple[str, str, float]]:
    """(label, text, least cover) of everything that is looked for."""
    return ([(label, text, 1.0 if len(_hashes(text)) < SHORT else MIN_COVER)
             for label, text in (*NOTICES, *license_paragraphs())]
            + [(label, text, 1.0) for label, text in creative_commons_notices()])


def _hashes(text: str) -> np.ndarray:
    return W.hashed_words(pa.array([text]), W.NOT_ALPHANUMERIC)[0]


def notice_windows(spark: SparkSession, notices=None) -> DataFrame:
    """(gram, notice, label, at, words, least): each window of each notice, by default of ``all_notices``."""
    rows = []
    for i, (label, text, least) in enumerate(notices or all_notices()):
        found = _hashes(text)
        rows += [(int(g), i, label, at, len(found), least)
                 for at, g in enumerate(W.hashed_ngrams(found, GRAM).view(np.int64).tolist())]
    return spark.createDataFrame(rows, "gram long, notice int, label string, at int, words int, least double")


def _windows(batches):
    """(row, grams): the window hashes of each text in order."""
    for batch in batches:
        for part in W.slices(batch, batch.column("text")):
            hashes, bounds = W.hashed_words(part.column("text"), W.NOT_ALPHANUMERIC)
            sizes = np.maximum(np.diff(bounds) - GRAM + 1, 0)
            grams = W.hashed_ngrams(hashes, GRAM) if len(hashes) >= GRAM else np.zeros(0, np.uint64)
            inside = np.zeros(len(grams), dtype=bool)  # not across two texts
            for start, size in zip(bounds[:-1].tolist(), sizes.tolist()):
                inside[start:start + size] = True
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), W.list_column(grams[inside].view(np.int64), sizes, pa.int64())], ["row", "grams"])


def find_notices(docs: DataFrame, notices=None) -> DataFrame:
    """(row, label, first, last, cover): spans of ``docs(row, text)`` that hold a notice, as word positions."""
    known = F.broadcast(notice_windows(docs.sparkSession, notices))  # a fixed table of some ten thousand rows
    votes = (docs.mapInArrow(_windows, "row long, grams array<long>")
                 .select("row", F.posexplode("grams").alias("place", "gram")).join(known, "gram")
                 .groupBy("row", "notice", "label", "words", "least", (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("at"), F.min("place").alias("first"), F.max("place").alias("last")))
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    new_span = F.when(F.col("diagonal") - F.lag("diagonal").over(along) <= MAX_SHIFT, 0).otherwise(1)
    spans = (votes.withColumn("new", new_span).withColumn("span", F.sum("new").over(along))
                  .groupBy("row", "notice", "label", "words", "least", "span")
                  .agg(F.flatten(F.collect_set("at")).alias("at"), F.min("first").alias("first"),
                       (F.max("last") + GRAM - 1).alias("last")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + GRAM - 1)))))
    return (spans.withColumn("cover", covered / F.col("words")).where(F.col("cover") >= F.col("least"))
                 .select("row", "label", "first", "last", "cover"))


def _named(names: dict[str, str]):
    phrases = [(_hashes(name), label) for name, label in names.items()]

    def run(batches):
        for batch in batches:
            for part in W.slices(batch, batch.column("text")):
                hashes, bounds = W.hashed_words(part.column("text"), W.NOT_ALPHANUMERIC)
                found = [[] for _ in range(part.num_rows)]
                for phrase, label in phrases:
                    n = len(hashes) - len(phrase) + 1
                    if n <= 0:
                        continue
                    hit = np.logical_and.reduce([hashes[i:n + i] == h for i, h in enumerate(phrase)])
                    at = np.flatnonzero(hit)
                    row = np.searchsorted(bounds, at, "right") - 1
                    for r, a in zip(row.tolist(), at.tolist()):
                        if a + len(phrase) <= bounds[r + 1]:
                            found[r].append((a - int(bounds[r]), label))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(np.diff(bounds)),
                     pa.array([[{"at": a, "label": x} for a, x in sorted(f)] for f in found],
                              pa.list_(pa.struct([("at", pa.int64()), ("label", pa.string())])))],
                    ["row", "n_words", "names"])
    return run


def name_places(docs: DataFrame, names: dict[str, str] = NAMES) -> DataFrame:
    """(row, n_words, names): where in each text of ``docs(row, text)`` a license is named."""
    return docs.mapInArrow(_named(names), "row long, n_words long, names array<struct<at: long, label: string>>")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named or quoted in each document. ``score`` is 1 where one is named, else the best cover."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    notices = (find_notices(docs).groupBy("row")
               .agg(F.collect_set("label").alias("quoted"), F.max("cover").alias("cover")))
    named = F.array_distinct(F.col("names.label"))
    joined = name_places(docs).join(notices, "row", "left")
    return joined.select(
        F.col("row").alias("doc_id"), "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.at").alias("first_word"), F.array_max("names.at").alias("last_word"),
        F.array_join(F.sort_array(named), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(named, F.coalesce("quoted", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.least(F.coalesce("cover", F.lit(0.0)), F.lit(1.0))).alias("score"))
