"""Identify the language of web pages and documents from several kinds of evidence.

Character trigrams give each text a likelihood under every language. Over the
whole table these soft votes are summed by site, by the site's domain and
altogether, and by the language that pages declare and the suffix of their
address. Bayes' rule then combines a page's text likelihood, how often pages
of a language declare what it declares and end as its address does, and the
prior of its site, which leans on its domain and on the whole table where the
site has few pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import read_corpus, small_or_shuffled, store

UNKNOWN = "und"
TRIGRAM_CELLS = 2**14

# Trigrams of one text depend on each other: beyond this many, more text adds no more certainty.
MAX_TRIGRAMS = 200

BROADCAST_SITES = 200_000


def trigram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the lower-cased text's byte trigrams that hold a letter."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8).astype(np.int64)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    data = np.where(letter, data, 32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    code = code[code != 0x202020]
    return np.bincount((code * 0x9E3779B1 >> 12) & (TRIGRAM_CELLS - 1), minlength=TRIGRAM_CELLS)


@dataclass
class TrigramModel:
    """Log-probability of each hashed trigram in each language; the last one is unknown text, where all are equally likely."""

    languages: list[str]
    log_p: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray:
        counts = trigram_counts(text)
        n = counts.sum()
        return counts @ self.log_p * (min(n, MAX_TRIGRAMS) / n) if n else np.zeros(len(self.languages))


def train_trigrams(labelled: DataFrame) -> TrigramModel:
    """Count the trigrams of each language in all rows of ``labelled`` (``text``, ``lang``) that have both."""
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                totals[lang] = totals.get(lang, 0) + trigram_counts(text)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": total[cells]})

    rows = (known.select("text", "lang").mapInPandas(count, "lang string, cell int, n bigint")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((TRIGRAM_CELLS, len(languages) + 1), 0.1)
    counts[rows["cell"], rows["lang"].map(languages.index).astype(int)] += rows["n"]
    counts[:, -1] = 1
    return TrigramModel([*languages, UNKNOWN], np.log(counts / counts.sum(0)))


def _posterior(log_weights: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    top = F.array_max(log_weights)
    shares = F.transform(log_weights, lambda x: F.exp(x - top))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))


def _votes(pages: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Summed soft votes per language, as an array, for each value of ``keys``."""
    return pages.groupBy(*keys).agg(F.array(*[F.sum(F.col("votes")[i]) for i in range(n)]).alias("votes"))


def identify_languages(pages: DataFrame, model: TrigramModel, strength: float = 5.0) -> DataFrame:
    """The language of every row of ``pages`` (``id``, ``text``, and possibly null ``declared``, ``host``).

    Returns ``id``, ``language``, ``probability`` and ``declared``. A text
    without letters is ``und``; text unlike any known language tends to it.
    ``strength`` is how many pages of its own a site needs to outweigh its
    domain, and a domain the whole table. Repeated rows each get a row. Other
    columns are ignored.
    """
    n = len(model.languages)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "declared": b["declared"], "host": b["host"], "evidence": [model.evidence(t) for t in b["text"]]})

    kind = dict(pages.dtypes)["id"]
    read = pages.select("id", "text", F.lower("declared").alias("declared"), F.lower("host").alias("host")).mapInPandas(
        weigh, f"id {kind}, declared string, host string, evidence array<double>")
    missing = F.lit("")
    domain, suffix = F.substring_index("host", ".", -2), F.substring_index("host", ".", -1)
    seen = store(read.select("id", "evidence", F.coalesce("declared", missing).alias("declared"), F.coalesce("host", missing).alias("host"))
                 .select("*", domain.alias("domain"), suffix.alias("suffix"), _posterior(F.col("evidence")).alias("votes")), "language", "evidence")

    total = _votes(seen, [], n).select(F.transform("votes", lambda v: (v + 1)).alias("all"))
    whole = total.first()
    if None in whole["all"]:  # no rows at all
        whole = {"all": [1.0] * n}
    in_all = F.array(*[F.lit(float(v)) for v in whole["all"]])
    share = F.array(*[F.lit(float(v) / sum(whole["all"])) for v in whole["all"]])

    def leaning(own: Column, base: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, base, lambda v, p: (v + strength * p) / (size + strength))

    domains = _votes(seen, ["domain"], n).select("domain", leaning(F.col("votes"), share).alias("domain_prior"))
    hosts = (_votes(seen, ["host", "domain"], n).join(domains, "domain")
             .select("host", F.transform(leaning(F.col("votes"), F.col("domain_prior")), F.ln).alias("site_prior")))
    given = {key: _votes(seen, [key], n).select(key, F.zip_with("votes", in_all, lambda v, t: F.ln((v + 0.1) / (t + 1))).alias(f"{key}_given"))
             for key in ("declared", "suffix")}
    fused = seen.join(small_or_shuffled(hosts, BROADCAST_SITES), "host")
    for key, table in given.items():
        fused = fused.join(small_or_shuffled(table, BROADCAST_SITES), key)
    parts = ["evidence", "site_prior", "declared_given", "suffix_given"]
    summed = F.transform(F.arrays_zip(*parts), lambda x: x["evidence"] + x["site_prior"] + x["declared_given"] + x["suffix_given"])
    judged = fused.select("id", "declared", "evidence", _posterior(summed).alias("p"))
    best = F.array_position("p", F.array_max("p")).cast("int")
    silent = F.forall("evidence", lambda x: x == 0)
    return judged.select("id", F.when(silent, UNKNOWN).otherwise(F.element_at(F.array(*map(F.lit, model.languages)), best)).alias("language"),
                         F.when(silent, 1.0).otherwise(F.array_max("p")).alias("probability"), "declared")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup, its address and its site's other pages."""
    model = train_trigrams(read_corpus(spark, data_dir, "documents", F.col("doc_id").alias("id"), "text", "lang"))
    html = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url", "html").select(
        F.col("page_id").alias("id"), html.alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"))
    return identify_languages(pages, model).withColumnRenamed("id", "page_id")
