"""Find licence notices by diagonal voting over word k-grams.

Each template is a short text. A k-gram that a document shares with a template
votes for the diagonal ``document position - template position``; a copied
passage gathers its votes on one diagonal, an edited one on a few neighbouring
diagonals, which are merged before the span is judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.text import alphanumeric_words, gram_hash, joined, read_corpus

# Names of licences as documents mention them, and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices and passages of common licences, and the label each stands for. Each is judged by itself, as texts often quote one alone.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit-text",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License.": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd-text",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl-text",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc-text",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.": "mit-text",
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.": "mit-text",
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE.": "mit-text",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.": "apache-2.0",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.": "bsd-text",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.": "bsd-text",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED.": "bsd-text",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
    "details.": "gpl-text",
    "You should have received a copy of the GNU General Public License along with this program.": "gpl-text",
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.": "isc-text",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "You are free to share, copy and redistribute the material in any medium or format, and to adapt, remix, transform, and "
    "build upon the material for any purpose, even commercially.": "cc-by-4.0",
}

PHRASE_GRAM = 2
NOTICE_GRAM = 4


def template_grams(spark: SparkSession, templates: dict[str, str], width: int, exact: bool) -> DataFrame:
    """One row per distinct k-gram of the templates (a fixed, short list) with every place where it stands."""
    rows = [(i, text, label) for i, (text, label) in enumerate(sorted(templates.items()))]
    words = (spark.createDataFrame(rows, "template int, text string, label string")
             .select("template", "label", alphanumeric_words(F.col("text")).alias("words"))
             .filter(F.size("words") >= width))
    placed = words.select("*", F.explode(F.expr(f"sequence(0, size(words) - {width})")).alias("place"))
    place = F.struct("template", "label", "place", (F.size("words") - width + 1).alias("grams"), F.lit(exact).alias("exact"))
    return (placed.groupBy(F.slice("words", F.col("place") + 1, F.lit(width)).alias(f"gram{width}"))
            .agg(F.collect_list(place).alias(f"places{width}"))
            .withColumn(f"hash{width}", gram_hash(F.col(f"gram{width}"), F.lit(0), width)))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  band: int = 3, min_coverage: float = 0.5) -> DataFrame:
    """One row per ``doc_id`` of ``documents`` (``doc_id``, ``text``) with the licences it names or quotes.

    ``phrases`` (two words or more each) count only where all their words stand
    consecutively: ``places`` holds every (start, label) of one, by start.
    ``notices`` may be edited: diagonals at most ``band`` words apart are
    merged, and a span counts when it holds ``min_coverage`` of the notice's
    k-grams within a length that fits the notice. ``spans`` holds (start, stop,
    label, coverage) of those. A null or empty text has no words and no
    licence. Rows that repeat a ``doc_id`` count as one document. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    short = template_grams(spark, PHRASES if phrases is None else phrases, PHRASE_GRAM, True)
    long = template_grams(spark, NOTICES if notices is None else notices, NOTICE_GRAM, False)
    texts = documents.select("doc_id", alphanumeric_words(F.col("text")).alias("words"))
    spread = texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "_word"))
    for width, grams in ((PHRASE_GRAM, short), (NOTICE_GRAM, long)):
        here = gram_hash(F.col("words"), F.col("at"), width)
        same = F.slice("words", F.col("at") + 1, F.lit(width)) == F.col(f"gram{width}")
        spread = spread.join(F.broadcast(grams), (here == F.col(f"hash{width}")) & same, "left")
    hits = spread.filter(F.expr(f"at IS NULL OR at = 0 OR places{PHRASE_GRAM} IS NOT NULL OR places{NOTICE_GRAM} IS NOT NULL"))
    nothing = F.array().cast(short.schema[f"places{PHRASE_GRAM}"].dataType)
    places = F.concat(F.coalesce(f"places{PHRASE_GRAM}", nothing), F.coalesce(f"places{NOTICE_GRAM}", nothing))
    votes = hits.select("doc_id", F.when(F.coalesce("at", F.lit(0)) == 0, F.size("words").cast("long")).alias("n_words"), "at",
                        F.explode_outer(places).alias("p"))

    diagonals = (votes.groupBy("doc_id", "p.template", "p.label", "p.grams", "p.exact", (F.col("at") - F.col("p.place")).alias("diagonal"))
                 .agg(F.max("n_words").alias("n_words"), F.countDistinct("p.place").alias("votes"),
                      F.min("at").alias("start"), F.max("at").alias("last")))
    w = Window.partitionBy("doc_id", "template", "exact").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(w) > F.when(F.col("exact"), 0).otherwise(band)
    merged = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("_new").over(w))
              .groupBy("doc_id", "template", "label", "grams", "exact", "run")
              .agg(F.max("n_words").alias("n_words"), F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("last").alias("last")))
    coverage = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    whole = F.col("exact") & (F.col("votes") == F.col("grams"))
    near = ~F.col("exact") & (coverage >= min_coverage) & (F.col("last") - F.col("start") < F.col("grams") + 2 * band)
    place = F.when(whole, F.struct(F.col("start").cast("long").alias("start"), "label"))
    span = F.when(near, F.struct(F.col("start").cast("long").alias("start"), (F.col("last") + NOTICE_GRAM).cast("long").alias("stop"),
                                 "label", coverage.alias("coverage")))
    return (merged.select("doc_id", "n_words", place.alias("place"), span.alias("span")).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_list("place")).alias("places"),
                 F.array_sort(F.collect_list("span")).alias("spans")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document; the score is the best evidence, a bare phrase counting half."""
    found = scan_licenses(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    best = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", "spans.label")).alias("labels"),
        F.greatest(best, F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"))
