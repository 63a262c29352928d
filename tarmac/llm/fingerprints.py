"""Fingerprint texts with invertible Bloom lookup tables of paragraph digests.

A text is cut into paragraphs: at line breaks and sentence ends, so that short
texts have several, and where long at places that its own letters set, so that
an edit changes only the pieces near it. A table has three rows of cells, the
more the longer the text. Every distinct paragraph adds its digest to one cell
of each row, which keeps a count and the XOR of its digests.

Subtracting two texts' tables cancels the paragraphs they share. Cells left
with one digest give it away, removing it frees others, and so on until the
differing digests are all recovered. Pairs of texts that differ in too much
for their tables get larger ones, until nothing stays hidden.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix
from tarmac.llm.text import in_slices, read_corpus, small_or_shuffled

ROWS = 3

# Documents are put side by side in blocks of this many ids; heads of more blocks than the bound are joined by shuffle.
BLOCK_IDS = 256
BROADCAST_BLOCKS = 1_000_000

PARAGRAPHS = re.compile(r"\n+|(?<=[.!?]) +")

# Paragraphs of more characters are cut further: before some of the words that follow a vowel, and in scripts without
# spaces behind one character in sixteen. Pieces of more than MOST_CHARS are cut at that length.
LONG_CHARS, MOST_CHARS = 128, 512
ONE_IN_SIXTEEN = "".join(f"\\u{x}E00-\\u{x}EFF" for x in "3456789ABCF")
CUTS = re.compile(rf"(?<=[aeiouyаеиоуαειου] )(?=[a-gа-жα-δ])|(?<=[{ONE_IN_SIXTEEN}])")

# The low 28 bits of a digest check the other 36, which tells a lone digest from the XOR of several.
CHECK_BITS = 28
LOW = np.uint64(2**CHECK_BITS - 1)


def paragraphs_of(text: str) -> Iterator[str]:
    """The text's paragraphs, long ones in pieces; none for a text without any."""
    for paragraph in PARAGRAPHS.split(text):
        for piece in CUTS.split(paragraph) if len(paragraph) > LONG_CHARS else (paragraph,):
            for at in range(0, len(piece), MOST_CHARS):
                yield piece[at:at + MOST_CHARS]


def check_of(digests: np.ndarray) -> np.ndarray:
    return mix(digests >> np.uint64(CHECK_BITS)) & LOW


def paragraph_digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of the text's paragraphs."""
    hashed = b"".join([hashlib.blake2b(p.encode(), digest_size=8).digest() for p in set(paragraphs_of(text))])
    high = np.frombuffer(hashed, "<u8") & ~LOW
    return np.unique(high | check_of(high))


class Tables(NamedTuple):
    """Tables of several texts, one after another: cells in a row, first cell of each table, and all cells' counts and XORs."""
    cells: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    xors: np.ndarray

    @classmethod
    def empty(cls, cells: np.ndarray) -> Tables:
        ends = np.cumsum(ROWS * cells)
        return cls(cells, ends - ROWS * cells, np.zeros(ends[-1] if len(ends) else 0, np.int32), np.zeros(ends[-1] if len(ends) else 0, np.uint64))

    def add(self, table: np.ndarray, digests: np.ndarray, times: np.ndarray | int) -> None:
        """Add each digest to its table, or take it out. Every size of table has cells of its own for a digest."""
        for row in range(ROWS):
            with np.errstate(over="ignore"):
                place = mix(digests + self.cells[table].astype(np.uint64), row + 1) % self.cells[table].astype(np.uint64)
            at = self.first[table] + row * self.cells[table] + place.astype(np.int64)
            np.add.at(self.counts, at, times)
            np.bitwise_xor.at(self.xors, at, digests)

    def written(self, i: int) -> str:
        """A table in base 64: each cell's count in 4 bytes, then each cell's XOR in 8, little-endian."""
        own = slice(self.first[i], self.first[i] + ROWS * self.cells[i])
        return base64.b64encode(self.counts[own].astype("<i4").tobytes() + self.xors[own].astype("<u8").tobytes()).decode()


def cells_for(n: np.ndarray) -> np.ndarray:
    """Cells in a row of a table for ``n`` digests: a power of 2, so that most versions of a text have tables of one size."""
    return 2 ** np.log2(n // 2 + 4).astype(np.int64)


def tables_of(sets: list[np.ndarray], cells: np.ndarray) -> Tables:
    tables = Tables.empty(cells)
    if sets:
        tables.add(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), 1)
    return tables


def recovered(left: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peel subtracted tables: recovered digests, the table of each, and whether all of a table's digests are out."""
    owner = np.repeat(np.arange(len(left.cells)), ROWS * left.cells)
    tables, digests = [owner[:0]], [left.xors[:0]]
    while True:
        lone = np.flatnonzero(np.abs(left.counts) == 1)
        lone = lone[left.xors[lone] & LOW == check_of(left.xors[lone])]
        if not len(lone):
            break
        # A digest may be alone in several rows.
        order = lone[np.lexsort((left.xors[lone], owner[lone]))]
        new = np.concatenate([[True], (np.diff(owner[order]) != 0) | (left.xors[order][1:] != left.xors[order][:-1])])
        table, found, n = owner[order][new], left.xors[order][new], left.counts[order][new]
        left.add(table, found, -n)
        tables.append(table)
        digests.append(found)
    hidden = np.bincount(owner[(left.counts != 0) | (left.xors != 0)], minlength=len(left.cells))
    return np.concatenate(digests), np.concatenate(tables), hidden == 0


def differences(a: list[np.ndarray], b: list[np.ndarray], least_cells: int = 0) -> list[np.ndarray]:
    """For each pair of texts' digests, those that only one of them has, as their tables tell."""
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(a)
    left = np.arange(len(a))
    cells = np.maximum(cells_for(np.array([max(len(x), len(y)) for x, y in zip(a, b)], np.int64)), least_cells)
    while len(left):
        one, other = tables_of([a[i] for i in left], cells), tables_of([b[i] for i in left], cells)
        digests, table, whole = recovered(one._replace(counts=one.counts - other.counts, xors=one.xors ^ other.xors))
        ends = np.cumsum(np.bincount(table, minlength=len(left)))
        for i, own, done in zip(left, np.split(digests[np.argsort(table, kind="stable")], ends[:-1]), whole):
            if done:
                out[i] = own
        left, cells = left[~whole], 2 * cells[~whole]
    return out


def with_previous(blocks: DataFrame, span: int) -> DataFrame:
    """Add to each number ``block`` the next lower one as ``before``. ``span`` is at least the highest less the lowest.

    Numbers meet in groups of neighbours; the lowest of a group gets the highest
    of the group before, found in the same way. No task sorts more than
    BLOCK_IDS numbers, however far apart they lie.
    """
    if span < BLOCK_IDS:
        return blocks.select("block", F.lag("block").over(Window.partitionBy(F.lit(0)).orderBy("block")).alias("before"))
    far = F.floor(F.col("block") / BLOCK_IDS)
    last = blocks.groupBy(far.alias("far")).agg(F.max("block").alias("last"))
    parents = with_previous(last.select(F.col("far").alias("block")), span // BLOCK_IDS + 1)
    ends = (parents.join(last.select(F.col("far").alias("before"), "last"), "before").select(F.col("block").alias("far"), "last"))
    inside = blocks.select("block", far.alias("far"), F.lag("block").over(Window.partitionBy(far).orderBy("block")).alias("left"))
    return inside.join(ends, "far", "left").select("block", F.coalesce("left", "last").alias("before"))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next higher ``doc_id``; the highest gets the text of the lowest.

    Texts are shuffled once, in blocks of neighbouring ids. The first document
    of a block also goes to the block before it, as the successor of its last.
    """
    block = F.coalesce(F.floor(F.col("doc_id") / BLOCK_IDS), F.lit(-2**62))
    blocks = documents.filter("doc_id IS NOT NULL").groupBy(block.alias("block")).agg(F.min("doc_id").alias("head"))
    low, high = blocks.agg(F.min("block"), F.max("block")).first()
    heads = (blocks.join(with_previous(blocks.select("block"), (high or 0) - (low or 0)), "block")
             .select("head", F.coalesce("before", F.lit(high)).alias("before")))
    placed = (documents.withColumn("block", block)
              .join(small_or_shuffled(heads, BROADCAST_BLOCKS), F.col("doc_id") == F.col("head"), "left"))
    copies = F.array_compact(F.array(F.struct("block", F.lit(False).alias("copy")),
                                     F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(True).alias("copy")))))
    both = placed.select("doc_id", "text", F.explode(copies).alias("at")).select("doc_id", "text", "at.*")
    w = Window.partitionBy("block").orderBy("copy", "doc_id", "text")
    return (both.select("copy", "doc_id", "text", F.lead("text").over(w).alias("next_text"))
            .filter(~F.col("copy")).drop("copy"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each row of ``documents`` (``doc_id``, ``text``), its edited text and the likeness of both and of the next text.

    The edited text has its last quarter (``floor(n_chars / 4)`` code points)
    replaced by the first as many, or all, of the next document by ``doc_id``.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (the tables in base 64), ``edited_differences`` and
    ``next_differences`` (the digests that only one of both texts has), and
    ``near_edited`` and ``near_next``: the share of both texts' paragraphs that
    is in both, 1 for two texts without any. A null text counts as empty.
    Repeated rows each get a row; a row without ``doc_id`` has no successor but
    the next such row. Other columns are ignored.
    """
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text", 2 << 20):
            texts, after = part.column("text").to_pylist(), [t or "" for t in part.column("next_text").to_pylist()]
            edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, after)]
            own, changed, following = ([paragraph_digests(t) for t in x] for x in (texts, edited, after))
            columns = {"doc_id": part.column("doc_id"), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                       "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited]}
            for name, sets in (("fingerprint", own), ("edited_fingerprint", changed)):
                tables = tables_of(sets, cells_for(np.array([len(s) for s in sets])))
                columns[name] = [tables.written(i) for i in range(len(sets))]
            for name, sets in (("edited", changed), ("next", following)):
                found = differences(own, sets)
                columns[f"{name}_differences"] = pa.array([d.view(np.int64) for d in found], pa.list_(pa.int64()))
                columns[f"near_{name}"] = [1 - len(d) / max(1, len(x) + len(y)) for d, x, y in zip(found, own, sets)]
            yield pa.RecordBatch.from_pydict(columns)

    texts = with_next_text(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return texts.mapInArrow(run, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                 "edited_differences array<bigint>, near_edited double, next_differences array<bigint>, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprint_documents(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
