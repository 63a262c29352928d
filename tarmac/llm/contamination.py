"""Find documents that contain passages of benchmark items.

An item's windows are its runs of 13 consecutive words; a shorter item is one
window. A document word is hit when it lies inside an occurrence of a window.
An occurrence needs every shingle of its window, so it is enough to look for
the window's rarest one: the corpus is scanned once for the benchmark's
shingles, their frequencies order each window's shingles, and only positions
of the rarest are compared with the whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import alphanumeric_words, gram_hash, read_corpus, small_or_shuffled, store
from tarmac.operators.common import first_per_key

# A benchmark of this many distinct shingles takes tens of MB in each executor; a larger one is joined by shuffle.
BROADCAST_SHINGLES = 500_000


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window (``window``, ``length``) with the ``items`` it belongs to; items without words have none."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), alphanumeric_words(F.col("text")).alias("words"))
             .filter(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(window_words))))
    starts = F.explode(F.expr("sequence(0, size(words) - length)"))
    return (items.select("item", "words", "length", starts.alias("at"))
            .groupBy(F.expr("slice(words, at + 1, length)").alias("window"), "length")
            .agg(F.collect_set("item").alias("items")))


def window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Every shingle of every window with its ``offset``; ``width`` is smaller only where the window is."""
    sized = windows.withColumn("width", F.least("length", F.lit(shingle_words)))
    placed = sized.withColumn("offset", F.explode(F.expr("sequence(0, length - width)")))
    shingle = F.coalesce(*[F.when(F.col("width") == k, gram_hash(F.col("window"), F.col("offset"), k))
                           for k in range(1, shingle_words + 1)])
    return placed.withColumn("shingle", shingle)


def _met_by_shuffle(documents: DataFrame, places: DataFrame, shingles: DataFrame) -> DataFrame:
    """The ``places`` of known ``shingles``, and the first of each document, with the document's words.

    Only ids, places and hashes are shuffled by shingle. The words are joined
    again to the places found, once for each document.
    """
    found = (places.join(shingles, F.col("key") == F.col("found")).distinct().groupBy(F.col("doc_id").alias("id"), "version")
             .agg(F.collect_list(F.struct("at", "found")).alias("places")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("words") == F.col("version"))
    first = F.array(F.struct(F.when(F.size("words") > 0, 0).alias("at"), F.lit(None).cast("long").alias("found")))
    joined = documents.join(found, same, "left").select("doc_id", "words", F.explode(F.concat(first, F.coalesce("places", F.array()))).alias("place"))
    return joined.select("doc_id", "words", "place.*")


def shingle_positions(documents: DataFrame, known: DataFrame, width: int, reach: int) -> DataFrame:
    """Positions of a document where a known shingle of ``width`` words starts, with the words around it.

    Every document also keeps its first position (null without words), so none is lost.
    """
    shingles = known.filter(F.col("width") == width).select(F.col("shingle").alias("found")).distinct()
    spread = documents.select("doc_id", "words", F.posexplode_outer("words").alias("at", "_word"))
    key = F.when(F.col("at") + width <= F.size("words"), gram_hash(F.col("words"), F.col("at"), width)).alias("key")
    if shingles.limit(BROADCAST_SHINGLES + 1).count() <= BROADCAST_SHINGLES:
        met = spread.select("doc_id", "words", "at", key).join(F.broadcast(shingles), F.col("key") == F.col("found"), "left")
    else:
        met = _met_by_shuffle(documents, spread.select("doc_id", F.xxhash64("words").alias("version"), "at", key), shingles)
    start = F.greatest(F.col("at") - (reach - width), F.lit(0))
    return (met.filter(F.col("found").isNotNull() | F.col("at").isNull() | (F.col("at") == 0))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "at", F.lit(width).alias("width"),
                    F.col("found").alias("shingle"), start.alias("near_start"),
                    F.when(F.col("found").isNotNull(), F.slice("words", start + 1, F.lit(2 * reach))).alias("near")))


def covered(spans: Column) -> Column:
    """Number of positions inside at least one of the (start, stop) spans, given in ascending order."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda seen, x: F.struct((seen["n"] + F.greatest(x["stop"] - F.greatest(seen["upto"], x["start"]), F.lit(0))).alias("n"),
                                 F.greatest(seen["upto"], x["stop"]).alias("upto")),
        lambda seen: seen["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 13, shingle_words: int = 4,
                       min_share: float = 0.05) -> DataFrame:
    """One row per ``doc_id`` of ``documents`` (``doc_id``, ``text``) judged against ``benchmark`` (``item_id``, ``text``).

    Returns ``n_words``, ``n_hit`` (words inside window occurrences), ``items``
    (ids of items with an occurring window, as strings, ascending) and
    ``contaminated`` (some word is hit, and at least ``min_share`` of them). A
    null or empty text has no words and is clean; an empty benchmark leaves
    every document clean. Rows that repeat a ``doc_id`` count as one document:
    its longest text gives ``n_words`` and all their occurrences count. Other
    columns are ignored.
    """
    windows = store(window_shingles(item_windows(benchmark, window_words), shingle_words), "contamination", "windows")
    widths = [r["width"] for r in windows.select("width").distinct().collect()] or [shingle_words]
    texts = documents.select("doc_id", alphanumeric_words(F.col("text")).alias("words"))
    seen = store(reduce(DataFrame.unionByName, [shingle_positions(texts, windows, k, window_words) for k in sorted(widths)]),
                 "contamination", "positions")

    counts = seen.filter("shingle IS NOT NULL").groupBy("width", "shingle").count()
    ranked = windows.join(counts, ["width", "shingle"], "left").fillna(0, ["count"])
    rarest = (first_per_key(ranked, ["window"], ["count", "shingle", "offset"]).filter(F.col("count") > 0)
              .select("width", "shingle", "offset", "length", "window", "items"))
    start = F.col("at") - F.col("offset")
    same = F.slice("near", start - F.col("near_start") + 1, F.col("length")) == F.col("window")
    fits = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    placed = (seen.filter("shingle IS NOT NULL").join(small_or_shuffled(rarest, BROADCAST_SHINGLES), ["width", "shingle"])
              .filter(fits & same)
              .select("doc_id", F.lit(0).cast("long").alias("n_words"), F.struct(start.alias("start"), (start + F.col("length")).alias("stop")).alias("span"),
                      "items"))
    sizes = seen.filter("at IS NULL OR at = 0").select("doc_id", "n_words")
    found = (sizes.unionByName(placed, allowMissingColumns=True).groupBy("doc_id")
             .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    judged = found.select("doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), "items")
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark: words hit, items found and the verdict."""
    found = find_contamination(read_corpus(spark, data_dir, "documents", "doc_id", "text"),
                               read_corpus(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
