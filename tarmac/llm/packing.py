"""Pack token sequences into rows of fixed length for training.

Documents longer than a row are cut into full rows and a rest, without losing
a token. The rests are packed best fit first: from the longest on, each goes
to the open row with the least room that still holds it. A segment tree over
the possible amounts of room finds that row in a few steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.text import read_corpus
from tarmac.llm.tokens import SPLIT_PATTERN, encoding, read_ranks

PACKED = ("ids binary, cu_lengths array<int>, position_resets array<int>, doc_ids array<{id}>, doc_starts array<bigint>")


class RoomTree:
    """Open rows by the room they have left; finds the least room of at least a given size."""

    def __init__(self, most: int) -> None:
        self.size = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]
        self.open = bytearray(2 * self.size)

    def _set(self, room: int, value: int) -> None:
        at = self.size + room
        self.open[at] = value
        while at > 1:
            at //= 2
            value = self.open[2 * at] | self.open[2 * at + 1]
            if self.open[at] == value:
                break
            self.open[at] = value

    def add(self, row: int, room: int) -> None:
        if room:
            self.rows[room].append(row)
            if len(self.rows[room]) == 1:
                self._set(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the tightest open row for ``need`` tokens, with its room."""
        at = self.size + need
        while not self.open[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self._set(room, 0)
        return row, room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Which pieces share a row: indexes into ``lengths``, each at most ``capacity``."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take(need)
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        rows[found[0]].append(i)
        tree.add(found[0], found[1] - need)
    return rows


def packed_rows(documents: Iterator[tuple[object, np.ndarray]], kind: pa.DataType, length: int, pad_id: int, id_type: str, pool_tokens: int) -> Iterator[pa.RecordBatch]:
    """Pack token ids of documents (an id of type ``kind`` and an int array) into rows; yields up to 1,000 rows at a time."""
    dtype = np.dtype(id_type).newbyteorder("<")

    def rows(groups: Iterator[list[tuple[object, int, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        while some := list(itertools.islice(groups, 1000)):
            out = np.full((len(some), length), pad_id, dtype)
            ends = [np.cumsum([0, *(len(ids) for _, _, ids in parts)]).tolist() for parts in some]
            for row, parts in zip(out, some):
                ids = np.concatenate([p[2] for p in parts])
                row[:len(ids)] = ids
            yield pa.RecordBatch.from_pydict({"ids": [row.tobytes() for row in out], "cu_lengths": pa.array(ends, pa.list_(pa.int32())),
                                              "position_resets": pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
                                              "doc_ids": pa.array([[p[0] for p in parts] for parts in some], pa.list_(kind)),
                                              "doc_starts": pa.array([[p[1] for p in parts] for parts in some], pa.list_(pa.int64()))})

    def packed(pool: list[tuple[object, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        yield from rows([pool[i] for i in r] for r in best_fit(np.array([len(p[2]) for p in pool], np.int64), length))

    pool: list[tuple[object, int, np.ndarray]] = []
    held = 0
    for doc_id, ids in documents:
        if len(ids) and (ids.max() > np.iinfo(dtype).max or ids.min() < 0):
            raise ValueError(f"token id {ids.max()} doesn't fit {id_type}")
        ids = ids.astype(dtype)
        cut = len(ids) - len(ids) % length
        yield from rows([(doc_id, at, ids[at:at + length])] for at in range(0, cut, length))
        if cut < len(ids):
            pool.append((doc_id, cut, ids[cut:].copy()))
            held += len(ids) - cut
        if held >= pool_tokens:
            yield from packed(pool)
            pool, held = [], 0
    yield from packed(pool)


def pack_tokens(documents: DataFrame, length: int = 2048, pad_id: int = 0, id_type: str = "uint16", pool_tokens: int = 4_000_000) -> DataFrame:
    """Pack ``documents`` (``doc_id``, ``token_ids``) into rows of ``length`` ids.

    ``ids`` holds a row's ids as little-endian ``id_type``, filled up with
    ``pad_id``: the rows of a file, one after another, are a matrix.
    ``cu_lengths`` are the cumulative lengths of its segments from 0 on, and
    ``position_resets`` the places where positions start again at 0. Segment i
    is the part of ``doc_ids[i]`` from token ``doc_starts[i]`` on. Every task
    packs what it reads, in pools of about ``pool_tokens`` tokens, so nothing is
    shuffled. Documents without tokens appear in no row; repeated rows are packed
    each. An id that ``id_type`` can't hold is an error.
    """
    kind = to_arrow_type(documents.schema["doc_id"].dataType)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id"), batch.column("token_ids")):
                yield doc_id.as_py(), np.asarray(ids.values if ids.is_valid else [], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed_rows(tokens(batches), kind, length, pad_id, id_type, pool_tokens)

    return documents.select("doc_id", "token_ids").mapInArrow(run, PACKED.format(id=dict(documents.dtypes)["doc_id"]))


def pack_texts(documents: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, length: int = 2048, pad_id: int = 0, id_type: str = "uint16",
               pool_tokens: int = 4_000_000) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and pack them as ``pack_tokens`` does, one text at a time. A null text has no tokens."""
    kind = to_arrow_type(documents.schema["doc_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks, pattern)
        tokens = ((doc_id.as_py(), np.array(encoder.encode_ordinary(text.as_py() or ""), np.int64)) for batch in batches
                  for doc_id, text in zip(batch.column("doc_id"), batch.column("text")))
        return packed_rows(tokens, kind, length, pad_id, id_type, pool_tokens)

    return documents.select("doc_id", "text").mapInArrow(run, PACKED.format(id=dict(documents.dtypes)["doc_id"]))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_texts(read_corpus(spark, data_dir, "documents", "doc_id", "text"), read_ranks())
