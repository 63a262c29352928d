"""The corpus queries and the pipeline on a small folder of tables, against brute-force versions."""

import hashlib
import os
import re

import pytest

import corpus_pipeline
from tarmac.llm import contamination, licenses, near_duplicates, quality, repeats, tokens
from tarmac.llm.text import read_corpus

PLAIN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return {r["doc_id"]: r["text"] for r in read_corpus(spark, folder, "documents", "doc_id", "text").collect()}


def result(df, *columns):
    rows = df.collect()
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_contaminated_documents(spark, small, texts):
    windows = {}
    for item in read_corpus(spark, small, "benchmark", "item_id", "text").collect():
        words = words_of(item["text"], ALPHANUMERIC)
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(item["item_id"]))
    want = {}
    for i, text in texts.items():
        words, hit, items = words_of(text, ALPHANUMERIC), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    items |= found
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert result(contamination.contaminated_documents(spark, small), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_document_groups(spark, small, texts):
    sets = {}
    for i, text in texts.items():
        words = words_of(text, PLAIN)
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert result(near_duplicates.document_groups(spark, small), "n_shingles", "component_id") == {i: (len(s), group[i]) for i, s in sets.items()}


def test_document_licenses(spark, small, texts):
    want = {}
    for i, text in texts.items():
        words = words_of(text, ALPHANUMERIC)
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert result(licenses.document_licenses(spark, small), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_document_tokens(spark, small, texts):
    encoder = tokens.encoding(tokens.read_ranks(), tokens.SPLIT_PATTERN)
    ids = {i: encoder.encode_ordinary(text or "") for i, text in texts.items()}
    want = {i: (len(x), sha(",".join(map(str, x))), sha(texts[i] or "")) for i, x in ids.items()}
    assert result(tokens.document_tokens(spark, small), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_documents_without_repeats(spark, small, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words, gone = re.findall(PLAIN, texts[i] or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone)))
    assert result(repeats.documents_without_repeats(spark, small), "n_words", "n_removed", "kept_sha256") == want


def test_document_quality_scores_every_document(spark, small, texts):
    found = result(quality.document_quality(spark, small), "score", "predicted")
    assert found.keys() == texts.keys()
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in found.values())


def test_pipeline_keeps_one_of_each_group_and_encodes_it(spark, small, texts):
    found = corpus_pipeline.run(spark, small)
    ranks = tokens.read_ranks()
    kept = result(found.withColumn("bytes", tokens.decode_tokens("token_ids", ranks)), "bytes")
    assert len(texts) / 2 < len(kept) < len(texts)
    assert all(bytes(decoded).decode() == (texts[i] or "") for i, (decoded,) in kept.items())
    groups = [g for i, (n, g) in result(near_duplicates.document_groups(spark, small), "n_shingles", "component_id").items() if i in kept and n]
    assert len(groups) == len(set(groups))
    dirty = result(contamination.contaminated_documents(spark, small), "contaminated")
    assert not any(dirty[i][0] for i in kept)


def test_repeated_and_missing_ids_count_as_members_of_their_group(spark):
    # Made-up rows: copies that repeat an id, lack one, or differ in one word.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "a"), (5, text, "b"), (None, text, "c"), (None, text, "d"), (3, text + " end", "e"), (5, "another text of its own", "f"),
            (None, "alone without an id here", "g"), (None, "alone without an id here", "h"), (7, None, "i"), (7, None, "j"), (8, "", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = sorted(r["row"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    assert kept in (list("efgijk"), list("efhijk"))
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
