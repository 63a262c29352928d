"""Group the spelling variants of a corpus's words: words that are one edit apart, the rare one pointing to the frequent one.

The vocabulary is hashed into Bloom filters, one for each word length. Every
task makes the edits of its words as hashes, without writing them out, and
probes the filters for them. Only the few edits that hit are written out and
joined with the vocabulary, which removes those that hit by chance. Filters
are sent to the tasks in portions of bounded size, however large the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shingles import mix
from tarmac.llm.text import in_slices, read_corpus, store

# Words are runs of A-Z (counted as a-z), a-z and U+00C0 to U+00FF: letters of Latin-1, where each takes one byte.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))

# A task passes on its counts whenever it holds this many words.
HELD_WORDS = 400_000

# A block of a filter is one 64-bit number, of which each word sets up to BITS bits.
WORDS_PER_BLOCK, BITS = 3, 5

# Blocks sent to the tasks at once (16 MB).
PORTION_BLOCKS = 1 << 21

# Edits made at once.
EDITS_AT_ONCE = 1 << 19

_BASE = 0x9E3779B97F4A7C15


class Shard(NamedTuple):
    """Part of the filter of one word length: its blocks from number ``first`` on, of ``total`` in all."""
    length: int
    total: int
    first: int
    blocks: np.ndarray


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` of the texts."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in in_slices(batches, "text"):
            for text in part.column("text").to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) >= HELD_WORDS:
                yield rows(counts)
                counts.clear()
        if counts:
            yield rows(counts)

    return documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    return np.array([pow(_BASE, i, 2**64) for i in range(length + 1)], np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Positions of the words of each length, and their characters as a table."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, np.array([words[i] for i in at], f"<U{length}").view(np.uint32).reshape(len(at), length).astype(np.uint64)


def _places(sums: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The block and the bits of words, given the sum of each word's characters times powers of the base."""
    x = mix(sums)
    bits = np.zeros(x.shape, np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << (x >> np.uint64(6 * i) & np.uint64(63))
    return ((x >> np.uint64(32)) % np.uint64(total)).astype(np.int64), bits


def _filled(words: DataFrame, totals: dict[int, int]) -> DataFrame:
    """The blocks of all filters that hold a word: ``length``, ``block``, ``bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch.column("word").to_pylist()):
                with np.errstate(over="ignore"):
                    block, bits = _places((letters * _powers(length)[:length]).sum(axis=1, dtype=np.uint64), totals[length])
                yield pa.RecordBatch.from_pydict({"length": np.full(len(block), length, np.int32), "block": block, "bits": bits.view(np.int64)})

    return words.select("word").mapInArrow(run, "length int, block bigint, bits bigint").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))


def portions(totals: dict[int, int], most: int) -> Iterator[list[tuple[int, int, int]]]:
    """Ranges of blocks (length, first, end) that cover all filters, at most ``most`` blocks at a time."""
    part, room = [], most
    for length, total in sorted(totals.items()):
        first = 0
        while first < total:
            end = min(total, first + room)
            part.append((length, first, end))
            room -= end - first
            first = end
            if not room:
                yield part
                part, room = [], most
    if part:
        yield part


def _edits(letters: np.ndarray, alphabet: np.ndarray, shards: list[Shard]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of words of one length that may be words: which word, where, and the new letter (0: deleted).

    Letters are only replaced by higher ones and none is inserted, as the other word of the pair makes that edit.
    """
    n, length = letters.shape
    power = _powers(length)
    shorter = pow(_BASE, -1, 2**64)
    with np.errstate(over="ignore"):
        terms = letters * power[:length]
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        whole = upto[:, -1:]
        for shard in shards:
            if shard.length == length:
                rise = alphabet[None, None, :] - letters[:, :, None]
                sums = whole[:, :, None] + rise * power[None, :length, None]
                valid = alphabet[None, None, :] > letters[:, :, None]
            else:
                sums = (upto - terms + (whole - upto) * np.uint64(shorter))[:, :, None]
                valid = np.ones(sums.shape, bool)
            word, at, new = np.nonzero(valid)
            block, bits = _places(sums[word, at, new], shard.total)
            inside = (block >= shard.first) & (block < shard.first + len(shard.blocks))
            hit = np.flatnonzero(inside)
            hit = hit[shard.blocks[block[hit] - shard.first] & bits[hit] == bits[hit]]
            yield word[hit], at[hit], alphabet[new[hit]] if shard.length == length else np.zeros(len(hit), np.uint64)


def likely_neighbours(words: DataFrame, alphabet: np.ndarray, shards: list[Shard]) -> DataFrame:
    """Edits of ``words`` (``word``, ``n``) that the filters let pass, as ``near``."""
    sent = words.sparkSession.sparkContext.broadcast(shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for length, rows, letters in _by_length(words):
                own = [s for s in sent.value if s.length in (length, length - 1)]
                step = max(1, EDITS_AT_ONCE // (length * len(alphabet)))
                for start in range(0, len(rows) if own else 0, step):
                    for word, at, new in _edits(letters[start:start + step], alphabet, own):
                        source = rows[start + word]
                        near = [words[w][:i] + (chr(x) if x else "") + words[w][i + 1:] for w, i, x in zip(source.tolist(), at.tolist(), new.tolist())]
                        yield pa.RecordBatch.from_pydict({"word": pa.array([words[w] for w in source.tolist()], pa.string()), "n": counts[source],
                                                          "near": pa.array(near, pa.string())})

    lengths = sorted({x for s in shards for x in (s.length, s.length + 1)})
    return words.filter(F.char_length("word").isin(lengths)).select("word", "n").mapInArrow(run, "word string, n bigint, near string").distinct()


def near_words(words: DataFrame, portion_blocks: int) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced character, in both directions."""
    totals = {r["length"]: -(-r["words"] // WORDS_PER_BLOCK) for r in words.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]), np.uint64)
    filled = store(_filled(words, totals), "spelling", "filters")
    pairs = None
    for ranges in portions(totals, portion_blocks):
        wanted = F.lit(False)
        for length, first, end in ranges:
            wanted |= (F.col("length") == length) & F.col("block").between(first, end - 1)
        table = filled.filter(wanted).toArrow()
        lengths, block, bits = (table[c].to_numpy() for c in ("length", "block", "bits"))
        shards = []
        for length, first, end in ranges:
            own = np.flatnonzero((lengths == length) & (block >= first) & (block < end))
            blocks = np.zeros(end - first, np.uint64)
            blocks[block[own] - first] = bits[own].view(np.uint64)
            shards.append(Shard(length, totals[length], first, blocks))
        found = likely_neighbours(words, alphabet, shards)
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    real = pairs.join(known, "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return real.select(F.explode(both).alias("pair")).select("pair.*")


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, where following ``form`` from word to word ends; the word itself if it has no form."""
    steps = store(words.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling", "steps")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = store(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling", "steps")
        steps = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Point each frequent word of ``documents`` (``text``) to the spelling it is likely a variant of.

    Words are runs of a-z, A-Z (counted as a-z) and U+00C0 to U+00FF; those of
    at least ``least_length`` letters that occur ``least_count`` times are
    compared. Returns ``word``, its count ``n``, ``n_near`` (words one inserted,
    deleted or replaced letter away), ``form`` (the most frequent of these, the
    first in code-point order among equals, if it occurs ``times`` as often as
    the word; else null), its count ``form_n``, and ``root``, where following
    forms ends. Null and empty texts have no words, repeated rows count, and
    other columns are ignored.
    """
    counted = count_words(documents).filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    words = store(counted, "spelling", "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words, PORTION_BLOCKS).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
                                                     F.when(frequent, -F.col("best.less")).alias("form_n"))
    return with_roots(store(formed, "spelling", "forms")).select("word", "form", "root", "n", "n_near", "form_n")
