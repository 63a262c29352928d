"""Audit how far the word use of each source departs from that of the other sources and of its whole language.

Frequencies are whole numbers per thousand million words, smoothed so that
words which a source lacks count too. A source's words are ranked by cells:
all words with the same count in the source and in the language have the same
excess, so it is worked out once per cell. Cells with equal excess merge, and
only those that reach the ranks asked for are expanded into words again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.text import in_slices, read_corpus, small_or_shuffled, store

# Letters are A-Z, a-z and all non-ASCII characters; A-Z count as a-z, every other byte separates.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

UNIT = 1_000_000_000
SMOOTHING = 5

# A task passes on its counts whenever it holds this many words.
HELD_WORDS = 200_000

# Words whose frequencies are compared at once, for all sources of a language.
BLOCK_WORDS = 512

# Languages with their sources' totals up to this number are sent to every task; more are joined by shuffle.
BROADCAST_GROUPS = 100_000


def count_terms(documents: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: ``n`` occurrences in ``docs`` documents. Each group also has an empty term."""
    def rows(counts: dict) -> pa.RecordBatch:
        columns = [(lang, source, term, n, docs[term]) for (lang, source), (words, docs) in counts.items() for term, n in words.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*columns), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))],
                                          ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))
        for part in in_slices(batches, "text"):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                words, docs = counts[lang, source]
                found = text.encode().translate(LETTERS).split()
                words.update(found)
                words[b""] += 0
                docs.update(set(found))
            if sum(len(words) for words, _ in counts.values()) >= HELD_WORDS:
                yield rows(counts)
                counts.clear()
        if counts:
            yield rows(counts)

    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(run, "lang string, source string, term binary, n bigint, docs bigint")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("term", F.col("term").cast("string")))


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed frequency of a word that occurs ``n`` times among ``total`` occurrences of ``kept`` words. Exact, also for huge counts."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    return 1 + F.call_function("div", above, F.greatest(total + SMOOTHING * kept, F.lit(1)).cast("decimal(20,0)"))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources' frequencies, from one row per language and block of words."""
    sums: dict[str, np.ndarray] = {}
    names: dict[str, list[str]] = {}
    for batch in batches:
        for i in range(batch.num_rows):
            lang, sources = batch.column("lang")[i].as_py(), batch.column("sources")[i].values
            entries = batch.column("entries")[i].values
            at = pc.index_in(entries.field("source"), sources.field("source")).to_numpy(zero_copy_only=False)
            words = entries.field("term").dictionary_encode()
            table = np.repeat(sources.field("absent").to_numpy()[:, None], len(words.dictionary), axis=1)
            table[at, words.indices.to_numpy()] = entries.field("p").to_numpy()
            if lang not in sums:
                sums[lang], names[lang] = np.zeros((len(sources), len(sources)), np.int64), sources.field("source").to_pylist()
            for row, own in zip(sums[lang], table):
                row += np.abs(table - own).sum(axis=1)
    for lang, table in sums.items():
        for own, row in zip(names[lang], table):
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(row), "source": [own] * len(row), "item": names[lang], "value": row})


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed difference of word frequencies between every two sources of a language: ``lang``, ``source``, ``item``, ``value``.

    A task holds one number for each pair of a language's sources.
    """
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / BLOCK_WORDS))
    blocks = kept.groupBy("lang", block.alias("block")).agg(F.collect_list(F.struct("source", "term", "p")).alias("entries"))
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", share(F.lit(0), F.col("total"), F.col("kept")).alias("absent")))).alias("sources"))
    sums = (blocks.join(sources, "lang").select("lang", "sources", "entries")
            .mapInArrow(_distances, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    a, b = groups.select("lang", "source"), groups.select("lang", F.col("source").alias("item"))
    return a.join(b, "lang").filter("source != item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def typical_terms(kept: DataFrame, ranks: int) -> DataFrame:
    """The words that a source uses more than its language does, by excess, up to ``ranks``."""
    group = ["lang", "source"]
    cells = (kept.groupBy(*group, "n", "lang_n", "p", "q").agg(F.count("*").alias("words")).filter("p > q")
             .withColumn("value", F.col("p") - F.col("q")))
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = (cells.groupBy(*group, "value").agg(F.sum("words").alias("words"))
              .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= ranks)
              .withColumn("before", F.sum("words").over(best.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
              .filter(F.col("before") < ranks))
    reached = cells.join(values.select(*group, "value", "before"), [*group, "value"]).select(*group, "n", "lang_n", "value", "before")
    alike = Window.partitionBy(*group, "value").orderBy("term")
    return (kept.join(reached, [*group, "n", "lang_n"]).withColumn("place", F.row_number().over(alike)).filter(F.col("place") <= ranks)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).filter(F.col("rank") <= ranks)
            .select(*group, F.col("term").alias("item"), "value", "rank"))


def audit_sources(documents: DataFrame, least_docs: int = 30, ranks: int = 50) -> DataFrame:
    """Rank, for each source of each language, the other sources by distance and the words typical of it.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty
    and other columns are ignored. A language keeps the words found in at least
    ``least_docs`` of its documents (repeated rows count). A word's frequency is
    1 + floor(10^9 (count + 5) / (all counts + 5 kept words)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source with the summed difference of all kept
    words' frequencies, the farthest first; part ``term`` the words whose
    frequency exceeds the language's, by excess, up to rank ``ranks``. Ties go
    by the item's UTF-8 bytes. A language with no kept words has distances of 0
    and no terms; without documents there are no rows.
    """
    counts = store(count_terms(documents), "divergence", "counts")
    words = counts.filter("term != ''")
    frequent = words.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    kept = store(words.drop("docs").join(frequent, ["lang", "term"]), "divergence", "kept")

    of_language = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("kept"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.filter("term = ''").select("lang", "source").join(of_source, ["lang", "source"], "left").join(of_language, "lang", "left")
              .fillna(0, ["total", "lang_total", "kept"]))
    groups = store(groups, "divergence", "groups")
    kept = (kept.join(small_or_shuffled(groups, BROADCAST_GROUPS), ["lang", "source"])
            .withColumn("p", share(F.col("n"), F.col("total"), F.col("kept"))).withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))))

    far = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(kept, groups).withColumn("rank", F.row_number().over(far))
    parts = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in (("pair", pairs), ("term", typical_terms(kept, ranks)))]
    return parts[0].union(parts[1])


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source of the documents departs from the others, and by which words."""
    return audit_sources(read_corpus(spark, data_dir, "documents", "text", "lang", "source"))
