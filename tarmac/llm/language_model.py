"""Score texts with a masked language model trained on the corpus itself.

A small network sees the two words before and the two after a hidden word and
predicts it. The network tells a word's class: each frequent word is one of its
own, the others share some; the word's share of its class comes from its count
over the whole corpus. Counts stay in a table with a row for each distinct
word: tasks get those of the most frequent words, the rest are joined to the
words of the texts. The sum of
the log-probabilities of all words, each given its neighbours on both sides,
is the text's pseudo-likelihood.

Every task trains on its own texts, starting from the same weights, and Spark
averages what they have learned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shingles import word_lists
from tarmac.llm.text import read_corpus, store

# Counts of at most this many words, the most frequent ones, are sent to every task.
SENT_WORDS = 2**18
OWN_CLASS, SHARED_CLASSES = 96, 32
CLASSES = OWN_CLASS + SHARED_CLASSES
REACH = 2
HIDDEN = 32
NOTHING = CLASSES

# Added to every count, so that a word the corpus doesn't have isn't impossible.
UNSEEN = 0.5


def _find(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in an ascending table, and whether it does."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return at, table[at] == words


@dataclass
class WordModel:
    """What tasks need: the words with a class of their own, the most frequent words and their log-counts, each class's log-count, and the network's weights."""

    own: np.ndarray
    frequent: np.ndarray
    log_counts: np.ndarray
    log_totals: np.ndarray
    weights: list[np.ndarray]

    def classes(self, words: np.ndarray) -> np.ndarray:
        at, found = _find(self.own, words)
        return np.where(found, at, OWN_CLASS + words % SHARED_CLASSES)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        table, bias = self.weights[0], self.weights[1]
        return np.tanh(sum(table[j][around[:, j]] for j in range(2 * REACH)) + bias)

    def log_p(self, around: np.ndarray, mine: np.ndarray) -> np.ndarray:
        """Log-probability of each word's class given the classes around it."""
        scores = self.hidden(around) @ self.weights[2] + self.weights[3]
        scores -= scores.max(1, keepdims=True)
        return scores[np.arange(len(mine)), mine] - np.log(np.exp(scores).sum(1))


@dataclass
class MaskedModel:
    """The model that tasks get, and the count ``n`` of every ``word`` of the corpus."""

    words: WordModel
    counts: DataFrame


def _texts(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words of groups of texts: the words, and each text's number of them."""
    group, size = [], 0
    for words in word_lists(texts):
        group.append(words.view(np.int64))
        size += len(words)
        if size >= 8192:
            yield np.concatenate(group), np.array([len(g) for g in group])
            group, size = [], 0
    if group:
        yield np.concatenate(group), np.array([len(g) for g in group])


def _around(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The classes of the neighbours of every word, on both sides, within its own text."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    out = np.full((len(classes), 2 * REACH), NOTHING)
    for j, step in enumerate([*range(-REACH, 0), *range(1, REACH + 1)]):
        here = np.arange(max(0, -step), len(classes) - max(0, step))
        here = here[text[here] == text[here + step]]
        out[here, j] = classes[here + step]
    return out


def count_words(documents: DataFrame) -> DataFrame:
    """How often (``n``) each distinct ``word``, told by its 64-bit hash, stands in the corpus."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                words, n = np.unique(np.concatenate(list(word_lists(b["text"]))), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return documents.select("text").mapInPandas(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def start_model(counts: DataFrame, seed: int = 3) -> WordModel:
    sizes = counts.groupBy(F.pmod("word", F.lit(SHARED_CLASSES)).cast("int").alias("shared"), "n").agg(F.count("*").alias("words")).toArrow().to_pandas()
    by_count = sizes.groupby("n")["words"].sum().sort_index(ascending=False).cumsum()
    sent = by_count.index[by_count <= SENT_WORDS]
    rows = counts.filter(F.col("n") >= (int(sent.min()) if len(sent) else 2**62)).toArrow().to_pandas().sort_values("word")
    own = rows.sort_values(["n", "word"], ascending=[False, True])[:OWN_CLASS].sort_values("word")

    totals = np.full(CLASSES, UNSEEN)
    np.add.at(totals, OWN_CLASS + sizes["shared"].to_numpy(), (sizes["n"] + UNSEEN) * sizes["words"])
    np.subtract.at(totals, OWN_CLASS + own["word"].to_numpy() % SHARED_CLASSES, own["n"] + UNSEEN)
    totals[:len(own)] = own["n"] + UNSEEN
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (2 * REACH, CLASSES + 1, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, CLASSES)), np.log(totals / totals.sum())]
    return WordModel(own["word"].to_numpy(), rows["word"].to_numpy(), np.log(rows["n"].to_numpy() + UNSEEN), np.log(totals), [w.astype(np.float32) for w in weights])


def learn(model: WordModel, groups: Iterator[tuple[np.ndarray, np.ndarray]], turn: int, rounds: int, rate: float) -> int:
    """Train on one word in ``rounds`` of each text, other ones in each ``turn``; returns the number of words seen.

    Places count from the start of a word's own text, so the turns share out
    the words alike however texts are grouped.
    """
    squares = [np.full_like(w, 1e-6) for w in model.weights]
    seen = 0
    for words, lengths in groups:
        places = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = np.flatnonzero(places % rounds == turn)
        if not len(at):
            continue
        classes = model.classes(words)
        around, target = _around(classes, lengths)[at], classes[at]
        h = model.hidden(around)
        scores = h @ model.weights[2] + model.weights[3]
        p = np.exp(scores - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(at)), target] -= 1
        p /= len(at)
        back = (p @ model.weights[2].T) * (1 - h * h)
        table = np.stack([np.eye(CLASSES + 1, dtype=np.float32)[around[:, j]].T @ back for j in range(2 * REACH)])
        for w, s, g in zip(model.weights, squares, (table, back.sum(0), h.T @ p, p.sum(0))):
            s += g * g
            w -= rate * g / np.sqrt(s)
        seen += len(at)
    return seen


def train_masked_model(documents: DataFrame, rounds: int = 2, rate: float = 0.05) -> MaskedModel:
    """Train on all of ``documents`` (``text``): every word is hidden and predicted once, in one of the rounds."""
    counts = store(count_words(documents), "language_model", "counts")
    model = start_model(counts)
    for turn in range(rounds):
        held = documents.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pd.DataFrame], turn: int = turn) -> Iterator[pd.DataFrame]:
            own = replace(held.value, weights=[w.copy() for w in held.value.weights])
            seen = learn(own, (g for b in batches for g in _texts(b["text"])), turn, rounds, rate)
            if seen:
                flat = np.concatenate([w.ravel() for w in own.weights]).astype(np.float64)
                yield pd.DataFrame({"i": np.arange(len(flat)), "w": flat * seen, "n": seen})

        rows = (documents.select("text").mapInPandas(run, "i int, w double, n bigint").groupBy("i")
                .agg((F.sum("w") / F.sum("n")).alias("w")).toArrow().sort_by("i"))
        if len(rows):
            flat, at, weights = rows["w"].to_numpy().astype(np.float32), 0, []
            for w in model.weights:
                weights.append(flat[at:at + w.size].reshape(w.shape))
                at += w.size
            model = replace(model, weights=weights)
    return MaskedModel(model, counts)


def score_texts(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """``n_tokens``, ``log_likelihood`` (summed over all words) and its mean per word for each row of ``documents`` (``doc_id``, ``text``).

    A text without words has a likelihood of 0 and no mean. Other columns are ignored.
    """
    held = documents.sparkSession.sparkContext.broadcast(model.words)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words_of, row = held.value, TaskContext.get().partitionId() << 40
        for b in batches:
            sizes, sums, rare = [], [], []
            for words, lengths in _texts(b["text"]):
                classes = words_of.classes(words)
                at, known = _find(words_of.frequent, words)
                log_p = words_of.log_p(_around(classes, lengths), classes) - words_of.log_totals[classes]
                log_p[known] += words_of.log_counts[at[known]]
                ends = np.concatenate([[0], np.cumsum(log_p, dtype=np.float64)])
                stops = np.cumsum(lengths)
                sizes.append(lengths)
                sums.append(ends[stops] - ends[stops - lengths])
                others = np.flatnonzero(~known)
                rare += np.split(words[others], np.searchsorted(others, stops[:-1]))
            yield pd.DataFrame({"row": row + np.arange(len(b)), "doc_id": b["doc_id"], "n_tokens": np.concatenate(sizes or [[]]),
                                "log_likelihood": np.concatenate(sums or [[]]), "rare": rare})
            row += len(b)

    kind = dict(documents.dtypes)["doc_id"]
    # Stored, as a repeated task could number its rows differently.
    seen = store(documents.select("doc_id", "text").mapInPandas(
        run, f"row bigint, doc_id {kind}, n_tokens bigint, log_likelihood double, rare array<bigint>"), "language_model", "texts")
    rest = (seen.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
            .groupBy("row").agg(F.sum(F.ln(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("rest")))
    return (seen.join(rest, "row", "left")
            .select("doc_id", "n_tokens", (F.col("log_likelihood") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return score_texts(documents, train_masked_model(documents))
