"""Remove passages that occurred before, in the same text or in another one, whatever surrounds them.

Think of every run of ``width`` words as an edge of a De Bruijn graph, and of
its least shorter run of words, by hash, as the node that it passes: equal
edges pass equal nodes. Consecutive edges of a text through one node make a
path. Most nodes occur once and are dropped, and with them their edges. Where
all texts take the same path through a node, that path is compacted: it is
kept or removed as one. Only where paths part are their edges compared one by
one. Places (text and word number) tell which occurrence is the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix, run_values, word_blocks
from tarmac.llm.text import in_slices, read_corpus, small_or_shuffled, store

# Words of a node.
NODE_WORDS = 8

# Nodes that occur more than once are sent to every task up to this number; more are matched by shuffle.
BROADCAST_NODES = 2_000_000

# The same for the ids of texts that have repeated passages.
BROADCAST_TEXTS = 2_000_000

# Bits for the place of a node among words that are hashed together.
_PLACE_BITS = 28


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - span + width], values[span - width:]) if span > width else values


def _paths(words: np.ndarray, at: np.ndarray, width: int, node_words: int) -> tuple[np.ndarray, ...]:
    """The paths of texts whose words lie one after another: text number, first word, number of edges, node and path value."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    edges = np.flatnonzero(text[:len(text) - width + 1] == text[width - 1:]) if len(text) >= width else np.zeros(0, np.int64)
    if not len(edges):
        return (edges,) * 3 + (words[:0],) * 2
    nodes, runs = run_values(words, node_words), run_values(words, width)
    low = np.uint64(2**_PLACE_BITS - 1)
    node = (_least(nodes & ~low | np.arange(len(nodes), dtype=np.uint64), width - node_words + 1) & low)[edges].astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(node)) + 1])
    n = np.diff(np.concatenate([first, [len(edges)]]))
    start, end = edges[first], edges[first + n - 1]
    with np.errstate(over="ignore"):
        # The first and the last edge of a path have all its words.
        path = mix(runs[start] + mix(runs[end] + n.astype(np.uint64)))
    return text[start], start - at[text[start]], n, nodes[node[first]], path


def find_paths(documents: DataFrame, width: int) -> DataFrame:
    """All paths of ``documents`` (``doc_id``, ``version``, ``text``): ``node``, ``path``, ``doc_id``, ``version``, ``at`` (first word) and ``n`` (edges)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            done = 0
            for words, at in word_blocks(part.column("text").to_pylist(), fold=False):
                text, start, n, node, path = _paths(words, at, width, node_words)
                row = pa.array(text + done)
                done += len(at) - 1
                yield pa.RecordBatch.from_pydict({"node": node.view(np.int64), "path": path.view(np.int64), "doc_id": part.column("doc_id").take(row),
                                                  "version": part.column("version").take(row), "at": start.astype(np.int32), "n": n.astype(np.int32)})

    node_words = max(1, min(NODE_WORDS, width // 2))
    kind = dict(documents.dtypes)["doc_id"]
    return documents.mapInArrow(run, f"node bigint, path bigint, doc_id {kind}, version int, at int, n int")


def edges_of(documents: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """The single edges of ``paths``, read again from the texts: ``node``, ``edge``, ``doc_id``, ``version``, ``at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            done = 0
            for words, at in word_blocks(part.column("text").to_pylist(), fold=False):
                edges = run_values(words, width)
                spans = part.column("spans").slice(done, len(at) - 1)
                row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
                start, n, node = (spans.flatten().field(c).to_numpy() for c in ("at", "n", "node"))
                each = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                took = pa.array(row + done)
                yield pa.RecordBatch.from_pydict({"node": np.repeat(node, n), "edge": edges[at[row] + each].view(np.int64), "doc_id": part.column("doc_id").take(took),
                                                  "version": part.column("version").take(took), "at": each.astype(np.int32)})
                done += len(at) - 1

    spans = paths.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "n", "node")).alias("spans"))
    kind = dict(documents.dtypes)["doc_id"]
    return with_spans(documents, spans).filter("spans IS NOT NULL").mapInArrow(run, f"node bigint, edge bigint, doc_id {kind}, version int, at int")


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add to each text its ``spans``, null if it has none.

    Only texts with spans are shuffled, as long as their ids can be sent to
    every task.
    """
    own = store(spans, "repeats", "spans").select(F.col("doc_id").alias("id"), F.col("version").alias("v"), "spans")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v"))
    columns = ["doc_id", "version", "text", "spans"]
    if own.limit(BROADCAST_TEXTS + 1).count() > BROADCAST_TEXTS:
        return documents.join(own, same, "left").select(columns)
    ids = F.broadcast(own.select("id", "v"))
    found = documents.join(ids, same, "left_semi").join(own, same).select(columns)
    rest = documents.join(ids, same, "left_anti").withColumn("spans", F.lit(None).cast(own.schema["spans"].dataType))
    return found.union(rest.select(columns))


def first_places(occurrences: DataFrame, *key: str) -> DataFrame:
    """The ``first`` place of each ``key``, and whether it occurs ``again`` at another one."""
    place = F.struct("doc_id", "at", "version")
    return (occurrences.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .select(*key, "first", (F.col("first") != F.col("last")).alias("again")))


def later_ones(occurrences: DataFrame, firsts: DataFrame, *key: str) -> DataFrame:
    """The rows whose ``key`` also occurs at an earlier place.

    ``firsts`` (see ``first_places``) must be stored, as Spark can split the rows
    of a frequent key only in a join that reads both sides from a shuffle.
    """
    place = F.struct("doc_id", "at", "version")
    return occurrences.join(firsts.filter("again").select(*key, "first"), list(key)).filter(~place.eqNullSafe(F.col("first"))).drop("first")


def repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    """Runs of words that occurred before: ``doc_id``, ``version``, ``at`` (first word), ``n`` (words)."""
    nodes = store(find_paths(documents, width).groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").select("node"), "repeats", "nodes")
    paths = store(find_paths(documents, width).join(small_or_shuffled(nodes, BROADCAST_NODES), "node", "left_semi"), "repeats", "paths")
    # Equal paths have equally many edges.
    firsts = store(first_places(paths, "node", "path", "n"), "repeats", "first_paths")
    copies = later_ones(paths, firsts, "node", "path", "n").select("doc_id", "version", "at", (F.col("n") + width - 1).alias("n"))

    parting = store(firsts.groupBy("node").agg(F.count("*").alias("paths")).filter("paths > 1").select("node"), "repeats", "parting")
    parted = firsts.join(small_or_shuffled(parting, BROADCAST_NODES), "node", "left_semi").select("node", "n", "first.*")
    single = store(edges_of(documents, parted, width), "repeats", "edges")
    edges = later_ones(single, store(first_places(single, "node", "edge").filter("again"), "repeats", "first_edges"), "node", "edge")
    return copies.union(edges.select("doc_id", "version", "at", F.lit(width).alias("n")))


def remove_repeats(documents: DataFrame, width: int = 20) -> DataFrame:
    """Remove from each text of ``documents`` (``doc_id``, ``text``) every word in a run of ``width`` words that started earlier.

    Words are parted by ASCII white space and compared as they are. Earlier
    means in a text with a smaller ``doc_id``, or further up in the same text;
    what is removed elsewhere still counts. Returns ``doc_id``, ``n_words``,
    ``removed`` (runs of removed words: ``at``, the first one's number from 0,
    and ``n``) and ``kept`` (the other words, joined by single spaces). A null
    text has no words. A null ``doc_id`` comes before all others. Exactly repeated
    rows count as one text and have the same result; other texts with one
    ``doc_id`` go by word number, then in a fixed order. Other columns are
    ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.hash("text")).select("doc_id", "version", "text")
    spans = repeated_spans(texts, width).groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            totals, removed, kept = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans")):
                words = text.encode().split()
                totals.append(len(words))
                runs = []
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at, n = (spans.values.field(c).to_numpy() for c in ("at", "n"))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).view(np.int8))).tolist()
                    runs = [{"at": a, "n": b - a} for a, b in zip(edges[::2], edges[1::2])]
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(runs)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "removed", "kept"])

    return with_spans(texts, spans).mapInArrow(run, f"doc_id {kind}, n_words bigint, removed array<struct<at: int, n: int>>, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document before and after removing repeated passages, and a digest of what is kept."""
    found = remove_repeats(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["n"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
