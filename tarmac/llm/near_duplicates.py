"""Join texts whose sets of word shingles overlap by Jaccard similarity, and group what the links connect.

Two sets that are similar enough share a shingle among the first few of each,
in whatever order all shingles are put: their prefix. With frequent shingles
last, the prefixes of unrelated texts hardly meet. Candidates must meet in the
prefixes of two such orders, and are then compared exactly. Before that, two
bounds have ruled out most of those that can't be similar: the number of
shingles each set has from the shared one on, and a small sketch of each set.

Texts with the same set are one node throughout. Within a list of sets that
share a prefix shingle, not all pairs are compared: first each set meets a few
pivots, and only sets that are still in different groups meet each other. That
finds the same groups, as a link between two members of one group adds nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shingles import mix, shingle_sets
from tarmac.llm.text import in_slices, read_corpus, small_or_shuffled, store

# Frequent shingles that every task knows; others count as rare. This only decides how many candidates there are.
KNOWN_FREQUENT = 500_000

BROADCAST_SETS = 2_000_000

LEAST_SKETCH_BITS = 1024
PIVOT_ROUNDS = 2
PIVOTS = 16

# Bytes of text that a task takes out of an Arrow batch at once.
SLICE = 2 << 20


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each shingle of a set flips: two sets differ in at least as many shingles as their sketches in bits.

    There are at least two bits for each shingle, as sketches of long texts
    would else look alike whatever they say, and always a power of 2.
    """
    bits = max(LEAST_SKETCH_BITS, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else LEAST_SKETCH_BITS
    flips = np.bincount((mix(shingles, 99) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def bits_apart(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ; the longer one is folded to the other's size, as if made with so few bits."""
    words = F.least(F.size(a), F.size(b))

    def folded(bits: Column) -> Column:
        turns = F.sequence(F.lit(0), F.floor(F.size(bits) / words).cast("int") - 1)
        none = F.array_repeat(F.lit(0).cast("long"), words)
        fold = F.aggregate(turns, none, lambda done, i: F.zip_with(done, F.slice(bits, i * words + 1, words), lambda x, y: x.bitwiseXOR(y)))
        return F.when(F.size(bits) == words, bits).otherwise(fold)

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)


def prefix_size(n: int, percent: int) -> int:
    """How many of ``n`` shingles must be looked at, so that any set similar by ``percent`` shares one of them."""
    return n - (percent * n + 99) // 100 + 1


def measure(documents: DataFrame, width: int) -> DataFrame:
    """Size, id and sketch of every text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches, "text", SLICE):
            sets = [(len(s), set_id(s), sketch(s)) for s in shingle_sets(b.column("text").to_pylist(), width)]
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "n": pa.array([x[0] for x in sets], pa.int64()),
                                              "set_id": pa.array([x[1] for x in sets], pa.int64()), "sketch": pa.array([x[2] for x in sets], pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(documents.dtypes)['doc_id']}, n bigint, set_id bigint, sketch array<bigint>")


def frequent_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, ascending, and their counts, over distinct sets that repeat them within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        # Whole batches: the more texts are counted at once, the more repeats are seen.
        for b in batches:
            new = [s for part in in_slices(iter([b]), "text", SLICE) for s in shingle_sets(part.column("text").to_pylist(), width)
                   if len(s) and (i := set_id(s)) not in seen and not seen.add(i)]
            if new:
                shingles = np.concatenate(new)
                new.clear()
                shingles.sort()
                repeated, n = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": repeated.view(np.int64), "n": n + 1})

    counts = documents.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(KNOWN_FREQUENT).toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy()[order]


def prefix(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int, order: int) -> np.ndarray:
    """The first shingles of a set in one global order: rare ones first, ties by a hash of their own for each order."""
    known, counts = frequent
    weight = np.zeros(len(shingles), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        weight = np.where(known[at] == shingles, counts[at], 0)
    return shingles[np.lexsort((mix(shingles, order), weight))[:prefix_size(len(shingles), percent)]]


def shared_prefixes(documents: DataFrame, frequent: Broadcast, width: int, percent: int) -> DataFrame:
    """The lists of sets that meet in a prefix shingle of the first order: ``shingle``, ``set_id``, ``n``, ``left``.

    ``left`` counts the set's shingles from this one on. Of equal lists only
    the one whose shingle comes first is kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in in_slices(batches, "text", SLICE):
            parts = []
            for s in shingle_sets(b.column("text").to_pylist(), width):
                if len(s) and (i := set_id(s)) not in seen:
                    seen.add(i)
                    parts.append((prefix(s, frequent.value, percent, 0).view(np.int64), i, len(s)))
            if parts:
                lengths = [len(p) for p, _, _ in parts]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate([p for p, _, _ in parts]), "set_id": np.repeat([i for _, i, _ in parts], lengths),
                    "n": np.repeat([n for _, _, n in parts], lengths).astype(np.int32),
                    "left": np.concatenate([n - np.arange(len(p)) for p, _, n in parts]).astype(np.int32)})

    entries = documents.select("text").mapInArrow(run, "shingle bigint, set_id bigint, n int, left int")
    by_shingle = "OVER (PARTITION BY shingle)"
    met = (entries.select("*", F.expr(f"min(set_id) {by_shingle}").alias("low"), F.expr(f"max(set_id) {by_shingle}").alias("high"))
           .filter("low < high").select("shingle", "set_id", "n", "left"))
    lists = store(met.distinct(), "near_duplicates", "lists")
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("set_id")), F.min("set_id"), F.max("set_id"))
    # Shingles of equal lists stand in the same order in all their sets, so any one member tells which is first.
    once = (lists.groupBy("shingle").agg(members.alias("members"), F.max_by("left", "set_id").alias("left"))
            .groupBy("members").agg(F.max_by("shingle", "left").alias("shingle")))
    return store(lists.join(once.select("shingle"), "shingle", "left_semi"), "near_duplicates", "distinct_lists")


def whole_sets(documents: DataFrame, firsts: DataFrame, ids: DataFrame, frequent: Broadcast, width: int, percent: int) -> DataFrame:
    """The sets named by ``ids``, made anew from their first documents, and their prefixes in the second order."""
    needed = firsts.join(small_or_shuffled(ids, BROADCAST_SETS), "set_id", "left_semi").select("set_id", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_slices(batches, "text", SLICE):
            sets = list(shingle_sets(b.column("text").to_pylist(), width))
            second = [prefix(s, frequent.value, percent, 1).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_pydict({"set_id": b.column("set_id"), "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                              "second": pa.array(second, pa.list_(pa.int64()))})

    texts = documents.select("doc_id", "text").join(small_or_shuffled(needed, BROADCAST_SETS), "doc_id")
    return texts.select("set_id", "text").mapInArrow(run, "set_id bigint, shingles array<bigint>, second array<bigint>")


class Comparison:
    """Decides which candidate pairs of sets are similar."""

    def __init__(self, documents: DataFrame, measured: DataFrame, lists: DataFrame, frequent: Broadcast, width: int, percent: int) -> None:
        members = lists.select("set_id").distinct()
        first = F.min_by(F.struct("doc_id", "n", "sketch"), "doc_id").alias("first")
        self.firsts = store(measured.join(members, "set_id", "left_semi").groupBy("set_id").agg(first).select("set_id", "first.*"), "near_duplicates", "firsts")
        self.texts, self.frequent, self.width, self.percent = documents, frequent, width, percent

    def similar(self, pairs: DataFrame, nearest: bool = False) -> DataFrame:
        """Those of ``pairs`` (``a``, ``b``) whose sketches allow it, that meet in the second order too and share enough.

        With ``nearest``, only the ``b`` with the most similar sketch is compared for each ``a``.
        """
        p = self.percent
        for x in "ab":
            pairs = pairs.join(self.firsts.select(F.col("set_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("sketch").alias(f"{x}_bits")), x)
        near = (pairs.select("a", "b", (F.col("a_n") + F.col("b_n")).alias("n"), bits_apart(F.col("a_bits"), F.col("b_bits")).alias("apart"))
                .filter((100 + p) * F.col("apart") <= (100 - p) * F.col("n")))
        if nearest:
            near = near.groupBy("a").agg(F.min_by("b", F.struct(F.col("apart") / F.col("n"), "b")).alias("b"))
        near = store(near.select("a", "b"), "near_duplicates", "candidates")
        ids = near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct()
        sets = store(whole_sets(self.texts, self.firsts, ids, self.frequent, self.width, p), "near_duplicates", "sets")
        left, right = (sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"{x}_all"), F.col("second").alias(f"{x}_second")) for x in "ab")
        both = near.join(left, "a").join(right, "b").filter(F.arrays_overlap("a_second", "b_second"))
        common = F.size(F.array_intersect("a_all", "b_all"))
        alike = both.filter(100 * common >= p * (F.size("a_all") + F.size("b_all") - common))
        return store(alike.select("a", "b"), "near_duplicates", "links")


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets have enough shingles from a shared one on, if that is the first they share."""
    return (100 + percent) * F.least(f"{a}left", f"{b}left").cast("long") >= percent * (F.col(f"{a}n").cast("long") + F.col(f"{b}n"))


def with_groups(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists that hold more than one group, with each member's group so far."""
    grouped = lists.join(connected_components(links), F.col("set_id") == F.col("node"), "left").select(
        "shingle", "set_id", "n", "left", F.coalesce("component", "set_id").alias("group"))
    open_lists = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return store(grouped.join(open_lists.select("shingle"), "shingle", "left_semi"), "near_duplicates", "open_lists")


def meet_pivots(lists: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pair each set with the pivots of its lists that are in another group; each turn has other pivots."""
    w = Window.partitionBy("shingle").orderBy(F.xxhash64(F.lit(turn), "set_id"), "set_id")
    pivots = (lists.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= PIVOTS)
              .select("shingle", F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("left").alias("pivot_left"),
                      F.col("group").alias("pivot_group")))
    met = lists.join(pivots, "shingle").filter((F.col("pivot_group") != F.col("group")) & _can_be_similar("pivot_", "", percent))
    return met.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Size of each text's shingle set and the group it belongs to, for every row of ``documents`` (``doc_id``, ``text``).

    A set holds the distinct runs of ``width`` words (cut at ASCII white space,
    A-Z as a-z); a text with fewer words is one run. Texts are linked if their
    sets' Jaccard similarity is at least ``percent`` hundredths, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null texts
    and texts without words are linked with nothing. Repeated rows each get a
    row. Other columns are ignored.
    """
    measured = store(measure(documents, width), "near_duplicates", "measured")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, width))
    lists = shared_prefixes(documents, frequent, width, percent)
    compare = Comparison(documents, measured, lists, frequent, width, percent)

    open_lists = lists.withColumn("group", F.col("set_id"))
    links = None
    for turn in range(PIVOT_ROUNDS):
        found = compare.similar(meet_pivots(open_lists, turn, percent), nearest=True)
        links = found if links is None else links.union(found)
        open_lists = with_groups(lists, links)
    a, b = (open_lists.select("shingle", *[F.col(c).alias(f"{x}_{c}") for c in ("set_id", "n", "left", "group")]) for x in "ab")
    rest = (a.join(b, "shingle").filter((F.col("a_set_id") < F.col("b_set_id")) & (F.col("a_group") != F.col("b_group"))
                                        & _can_be_similar("a_", "b_", percent))
            .select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct())
    links = links.union(compare.similar(rest))

    groups = connected_components(links)
    first = measured.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    joined = first.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "first", F.coalesce("component", "set_id").alias("group"))
    smallest = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    by_set = joined.join(smallest, "group").select("set_id", "component_id")
    return measured.join(by_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
