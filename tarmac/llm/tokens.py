"""Byte-level BPE over a table of texts, encoding each distinct word of the corpus once.

Texts are split into words (pre-tokens) and each batch of texts becomes a
list of word numbers plus its distinct words. Only the distinct words are
dealt by word over the cluster, where each is encoded once; their ids return
to the batches that asked, which put them in place of the numbers. Frequent
words thus cost one row per batch, however often they occur.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import cut, read_corpus

# Encoded words that a task remembers; with more, it starts anew and encodes those that return again.
KNOWN_WORDS = 1_000_000

# Words of texts, repeated ones too, that are numbered together; it takes some 30 bytes of memory for each.
NUMBERED_WORDS = 3_000_000

# Words whose ids are put in place at once.
PLACED_WORDS = 1 << 18

# How the vocabularies' publishers split text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(name: str = MULTILINGUAL_RANKS, folder: str | None = None) -> bytes:
    """A rank file: one base64 token and its id per line. The folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(2)
def token_bytes(ranks: bytes) -> dict[bytes, int]:
    """The id of each token, by its bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(4)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=token_bytes(ranks), special_tokens={})


def split_words(text: str, pattern: str) -> Column:
    """The words of a text in order; joined they give the text again. White space means all of Unicode's."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?U){pattern}"), F.lit(0))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in parts of about NUMBERED_WORDS words."""
    for batch in batches:
        yield from cut(batch, np.diff(batch.column("words").offsets.to_numpy()), NUMBERED_WORDS)


def _numbered(batch: pa.RecordBatch) -> tuple[int, pa.Array, np.ndarray, np.ndarray]:
    """A key of the batch's content, its distinct words, the number of each word in order, and each text's word count."""
    words = batch.column("words")
    lengths = np.diff(words.offsets.to_numpy()).astype(np.int32)
    coded = words.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).view(np.uint32)
    content = hashlib.blake2b(digest_size=8)
    for part in (numbers, lengths):
        content.update(part)
    ends = np.frombuffer(coded.dictionary.buffers()[1], np.int32)[:len(coded.dictionary) + 1]
    content.update(ends.tobytes())
    if len(ends) and coded.dictionary.buffers()[2]:
        content.update(memoryview(coded.dictionary.buffers()[2])[:ends[-1]])
    return int.from_bytes(content.digest(), "little", signed=True), coded.dictionary, numbers, lengths


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, as their high bytes hardly vary."""
    return pa.compress(numbers.astype(np.uint32, copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n).T.copy().view(np.uint32).ravel()


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        key, words, _, _ = _numbered(batch)
        if len(words):
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(np.full(len(words), key)), pa.array(np.arange(len(words), dtype=np.int32))],
                                             ["word", "batch", "number"])


def numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        key, words, numbers, lengths = _numbered(batch)
        yield pa.RecordBatch.from_pylist([{
            "batch": key, "ids": batch.column("doc_id").to_pylist(), "lengths": lengths.tolist(), "n_words": len(words), "n": len(numbers),
            "numbers": _pack(numbers)}],
            schema=pa.schema([("batch", pa.int64()), ("ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int32())),
                              ("n_words", pa.int32()), ("n", pa.int64()), ("numbers", pa.binary())]))


def encode_words(words: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each distinct ``word`` once, where Spark has gathered its rows, and pack the ids for each batch."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = encoding(ranks, r"(?s:.+)"), {}
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = [w for w in distinct if w not in known]
            known.update(zip(new, (np.array(ids, np.uint32).tobytes() for ids in encoder.encode_ordinary_batch(new, num_threads=1))))
            ids = [known[w] for w in distinct]
            which, asked = coded.indices.to_numpy(zero_copy_only=False), batch.column("batch").to_numpy()
            numbers = batch.column("number").to_numpy()
            order = np.argsort(asked, kind="stable")
            rows = []
            for part in np.split(order, np.flatnonzero(np.diff(asked[order])) + 1):
                if len(part):
                    own = [ids[i] for i in which[part]]
                    flat = np.frombuffer(b"".join(own), np.uint32)
                    rows.append({"batch": int(asked[part[0]]), "n": len(part), "n_ids": len(flat), "numbers": _pack(numbers[part]),
                                 "sizes": _pack(np.array([len(x) // 4 for x in own])), "tokens": _pack(flat)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("batch", pa.int64()), ("n", pa.int64()), ("n_ids", pa.int64()), ("numbers", pa.binary()), ("sizes", pa.binary()), ("tokens", pa.binary())]))

    return words.repartition("word").mapInArrow(encode, "batch bigint, n bigint, n_ids bigint, numbers binary, sizes binary, tokens binary")


def encode_texts(documents: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids (``token_ids``) of each row of ``documents`` (``doc_id``, ``text``), without special tokens.

    A null or empty text has no ids. Repeated rows each get a row. Other columns
    are ignored. The texts are read twice and must come in the same batches, as
    they do from files; store the result of a shuffle first. Other batches end
    the job with an error.
    """
    split = documents.select("doc_id", split_words("text", pattern).alias("words"))
    kind = dict(documents.dtypes)["doc_id"]
    texts = split.mapInArrow(numbered_texts, f"batch bigint, ids array<{kind}>, lengths array<int>, n_words int, n bigint, numbers binary")
    encoded = encode_words(split.mapInArrow(distinct_words, "word string, batch bigint, number int"), ranks)

    def assemble(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = [(_unpack(r["numbers"], r["n"]), _unpack(r["sizes"], r["n"]), _unpack(r["tokens"], r["n_ids"])) for r in right.to_pylist()]
        number, size, tokens = (np.concatenate(x) for x in zip(*asked)) if asked else (np.zeros(0, np.uint32),) * 3
        number, own = np.unique(number, return_index=True)
        size, start = size[own].astype(np.int64), (np.cumsum(size, dtype=np.int64) - size)[own]
        parts = [pa.table({"doc_id": pa.array([], left.schema.field("ids").type.value_type), "token_ids": pa.array([], pa.list_(pa.int32()))})]
        for r in left.to_pylist():
            if r["n_words"] != len(number):
                raise RuntimeError("a batch of texts was read differently the second time; its words can't be matched")
            words, ids, ends = _unpack(r["numbers"], r["n"]), [tokens[:0]], [np.zeros(1, np.int64)]
            for at in range(0, len(words), PLACED_WORDS):
                some = words[at:at + PLACED_WORDS]
                n = size[some]
                end = np.cumsum(n)
                ids.append(tokens[np.repeat(start[some] - end + n, n) + np.arange(end[-1])])
                ends.append((end + ends[-1][-1]).astype(np.int64))
            offsets = np.concatenate(ends)[np.concatenate([[0], np.cumsum(r["lengths"], dtype=np.int64)])]
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
            parts.append(pa.table({"doc_id": pa.array(r["ids"], parts[0].schema.field("doc_id").type), "token_ids": ids}))
        return pa.concat_tables(parts)

    return texts.groupBy("batch").cogroup(encoded.groupBy("batch")).applyInArrow(assemble, f"doc_id {kind}, token_ids array<int>")


def decode_tokens(token_ids: str, ranks: bytes) -> Column:
    """The bytes that an array of ids stands for, looked up id by id in the table of token bytes; an unknown id is an error."""
    by_id = {rank: token.hex() for token, rank in token_bytes(ranks).items()}
    table = F.split(F.lit(",".join(by_id.get(i, "") for i in range(max(by_id) + 1))), ",")
    return F.unhex(F.array_join(F.transform(token_ids, lambda i: F.element_at(table, i + 1)), ""))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again: the number of tokens and digests of both."""
    ranks = read_ranks()
    encoded = encode_texts(read_corpus(spark, data_dir, "documents", "doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode_tokens("token_ids", ranks), 256).alias("decoded_sha256"))
