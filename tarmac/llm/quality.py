"""Score text quality with a classifier learned from good examples and unlabelled text.

Only trusted good texts and a plain sample of the corpus are needed. The
classifier minimises the non-negative unbiased risk: the risk of calling
unlabelled text bad, less the share of it that good text explains (the class
prior), never below zero, so that a flexible model cannot overfit it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shingles import word_hashes
from tarmac.llm.text import read_corpus

# Bytes whose share of a text is a feature, besides classes of bytes.
_MARKS = b".,;:!?|%$#&*<>{}[]()/\\=+-_~^@\"'\n"


def text_features(text: str | None) -> np.ndarray:
    """Shares of letters, signs and repeated words in a whole text; an empty text gives zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(len(data), 1)
    counts = np.bincount(data, minlength=256) / n
    words = word_hashes(data.tobytes())
    n_words = max(len(words), 1)
    distinct, times = np.unique(words, return_counts=True)
    repeats = np.count_nonzero(words[1:] == words[:-1]) / n_words
    shape = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), counts[32], counts[:32].sum(),
             len(distinct) / n_words, times.max(initial=0) / n_words, repeats, len(data) / n_words / 10, np.log1p(len(data)) / 10,
             np.log1p(n_words) / 10]
    return np.concatenate([np.sqrt(counts[list(_MARKS)]), shape]).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-(np.tanh(x @ w1 + b1) @ w2 + b2)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, epochs: int = 40,
                            batch: int = 512, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss; ``prior`` is the share of good text in ``unlabelled``."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled))
    d = good.shape[1]
    weights = [rng.normal(0, d ** -0.5, (d, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(unlabelled))
        for at in range(0, len(order), batch):
            p, u = good[rng.integers(0, len(good), batch)], unlabelled[order[at:at + batch]]
            x = np.concatenate([p, u])
            h = np.tanh(x @ weights[0] + weights[1])
            s = 1 / (1 + np.exp(-(h @ weights[2] + weights[3])))
            slope, is_good = s * (1 - s), np.arange(len(x)) < len(p)
            bad_risk = s[~is_good].mean() - prior * s[is_good].mean()
            # The loss of calling a text bad is its score, of calling it good one less the score.
            g_good = np.where(is_good, -prior * slope / len(p), 0)
            g_bad = np.where(is_good, -prior * slope / len(p), slope / len(u))
            g = g_good + g_bad if bad_risk >= 0 else -g_bad
            back = np.outer(g, weights[2]) * (1 - h * h)
            grads = [x.T @ back, back.sum(0), h.T @ g, np.array([g.sum()])]
            step += 1
            for i, grad in enumerate(grads):
                grad = grad + 1e-4 * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.999 * second[i] + 0.001 * grad * grad
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def _featured(texts: DataFrame) -> np.ndarray:
    """Features of a bounded set of texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"x": [text_features(t).tolist() for t in b["text"]]})

    rows = texts.select("text").mapInPandas(run, "x array<float>").collect()
    return np.array([r["x"] for r in rows], np.float32).reshape(len(rows), -1)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> QualityModel | None:
    """Learn from the good rows of ``labels`` (``doc_id``, ``quality``) and from unlabelled documents, at most ``max_rows`` of each.

    Rows are taken by a hash of their id. The share of good rows among the
    labelled ones estimates the class prior. Returns None if no good example or
    no text is at hand.
    """
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
    prior = known.agg(F.avg("quality")).first()[0]
    by_hash = F.xxhash64(F.lit("quality"), "doc_id"), "doc_id"
    picked = []
    for rows in (known.filter("quality = 1"), documents.filter("doc_id IS NOT NULL")):
        ids = rows.select("doc_id").orderBy(*by_hash).limit(max_rows)
        picked.append(_featured(documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")))
    if not prior or not len(picked[0]) or not len(picked[1]):
        return None
    return fit_positive_unlabelled(*picked, prior=min(float(prior), 0.99))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every row of ``documents``, from its whole ``text``; a null text counts as empty.

    Without a model every text gets 0.5. Other columns stay as they are, except
    an earlier ``quality_score``.
    """
    documents = documents.drop("quality_score")
    if model is None:
        return documents.withColumn("quality_score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.stack([text_features(t) for t in batch])) if len(batch) else [], dtype=float)

    return documents.withColumn("quality_score", score("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. A third of the ids is held out: neither their labels nor their texts are learned from."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_quality_model(documents.filter(~held_out), read_corpus(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
