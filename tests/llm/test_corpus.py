"""The corpus operators against brute-force versions, exact round trips and planted signals. All texts are made up for the tests."""

import base64
import datetime as dt
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import contamination, language_model, tokens, url_lists
from tarmac.llm.contamination import find_contamination
from tarmac.llm.fingerprints import Tables, differences, fingerprint_documents, paragraph_digests, paragraphs_of, recovered, tables_of, with_next_text
from tarmac.llm.language import identify_languages, train_trigrams
from tarmac.llm.language_model import count_words, score_texts, train_masked_model
from tarmac.llm.licenses import PHRASES, scan_licenses
from tarmac.llm.near_duplicates import bits_apart, near_duplicates, sketch
from tarmac.llm.packing import best_fit, pack_texts, pack_tokens
from tarmac.llm.quality import score_quality, train_quality_model
from tarmac.llm.shingles import shingle_sets
from tarmac.llm.tokens import SPLIT_PATTERN, decode_tokens, encode_texts, encoding, read_ranks
from tarmac.llm.url_lists import judge_captures

WORDS = [a + b for a in "ba co di fu gé Ha".split() for b in "lo mi nu pa rö st".split()]
ODD = [None, "", "  \n ", "x", "?!", "É é ß 東京 🙂", "word " * 3000]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


def corpus(spark, texts):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "extra", 0) for i, t in enumerate(texts)], "doc_id long, text string, words string, n long").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def alnum(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("sent", [contamination.BROADCAST_SHINGLES, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(contamination, "BROADCAST_SHINGLES", sent)
    rng = random.Random(1)
    items = [prose(rng, 30), prose(rng, 13), "Two words", "", None]
    texts = ODD + [prose(rng, 40) + " " + items[0][: 5 * k] + " " + prose(rng, 20) for k in range(1, 30)] + [items[1], "two, words two words"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = by_id(find_contamination(corpus(spark, texts), bench))
    windows = {}
    for item, text in enumerate(items):
        words = alnum(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    for i, text in enumerate(texts):
        words, hit, found = alnum(text), set(), set()
        for w, ids in windows.items():
            for at in range(len(words) - len(w) + 1):
                if tuple(words[at:at + len(w)]) == w:
                    hit |= set(range(at, at + len(w)))
                    found |= ids
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(found))


def test_license_places_match_brute_force(spark):
    rng = random.Random(2)
    names = ["MIT License", "the GNU General Public License, version 3", "Apache License", "CC-BY", "gnu general license", "MIT mit license"]
    texts = ODD + [prose(rng, 9) + " " + rng.choice(names) + " " + rng.choice(names) + prose(rng, 4) for _ in range(40)]
    got = by_id(scan_licenses(corpus(spark, texts)))
    for i, text in enumerate(texts):
        words = alnum(text)
        want = sorted((at, label) for p, label in PHRASES.items() for at in range(len(words)) if words[at:at + len(p.split())] == p.split())
        assert (got[i]["n_words"], [tuple(p) for p in got[i]["places"]]) == (len(words), want)


def test_edited_license_notice_is_found(spark):
    text = ("intro words here. Licensed under the Apache License, Version 2.0 (the License); you may certainly not use this file except in "
            "compliance with the License.")
    spans = scan_licenses(corpus(spark, [text])).first()["spans"]
    assert "apache-2.0" in [s["label"] for s in spans]


def test_passages_of_a_licence_are_found_alone(spark):
    texts = ["some code. The software is provided as is, without any warranty of any kind, express or implied, including but not limited to the "
             "warranties of merchantability, fitness for a particular purpose and noninfringement. more words",
             "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
             "The software is provided by a team, without a manual of any kind, and the following list of conditions is short."]
    found = by_id(scan_licenses(corpus(spark, texts)))
    assert [sorted({s["label"] for s in found[i]["spans"]}) for i in range(3)] == [["mit-text"], ["bsd-text"], []]


def test_fingerprints_measure_shared_paragraphs(spark):
    rng = random.Random(3)
    texts = ODD + [prose(rng, rng.choice([5, 80, 900])) for _ in range(20)]
    texts += [texts[-1]]
    got = by_id(fingerprint_documents(corpus(spark, texts)))

    def paragraphs(text):
        whole = [p for p in re.split(r"\n+|(?<=[.!?]) +", text) if p]
        pieces = list(paragraphs_of(text))
        assert "".join(pieces) == "".join(whole) and max(map(len, pieces), default=0) <= 512
        assert set(pieces) >= {p for p in whole if len(p) <= 128}
        return set(pieces)

    def edit(text, after):
        quarter = len(text) // 4
        return text[:len(text) - quarter] + after[:quarter]

    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = edit(text, after)
        for other, near in ((edited, got[i]["near_edited"]), (after, got[i]["near_next"])):
            a, b = paragraphs(text), paragraphs(other)
            assert near == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0)
    assert got[len(texts) - 1]["fingerprint"] == got[len(texts) - 2]["fingerprint"]


def test_edit_of_text_without_sentence_ends_keeps_most_pieces(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(WORDS) for _ in range(800)), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(4000)), "word " * 3000]
    got = by_id(fingerprint_documents(corpus(spark, texts)))
    # The last text repeats itself: its few distinct pieces stay, but those of the inserted text outnumber them.
    assert got[0]["near_edited"] > 0.5 and got[1]["near_edited"] > 0.5 and got[2]["near_edited"] > 0


def test_stored_fingerprints_tell_many_differences(spark):
    texts = ["\n".join(f"line {i} of {k}" for i in range(600)) for k in range(2)]
    row = fingerprint_documents(corpus(spark, texts)).first()

    def table(fingerprint):
        data = base64.b64decode(fingerprint)
        n = len(data) // 12
        return np.frombuffer(data[:4 * n], "<i4"), np.frombuffer(data[4 * n:], "<u8")

    (n_a, x_a), (n_b, x_b) = table(row["fingerprint"]), table(row["edited_fingerprint"])
    cells = np.array([len(n_a) // 3])
    found, _, whole = recovered(Tables(cells, np.array([0]), n_a - n_b, x_a ^ x_b))
    assert len(row["edited_differences"]) > 200 and whole.all()
    assert sorted(found.view(np.int64)) == sorted(row["edited_differences"])


def test_larger_tables_follow_where_digests_stay_hidden():
    digests = [paragraph_digests("\n".join(f"{k} line {i}" for i in range(n))) for k, n in enumerate((400, 400, 3, 0))]
    pairs = [(0, 1), (0, 2), (2, 3), (0, 0), (3, 3)]
    small = tables_of([np.union1d(digests[0], digests[1])], np.array([204]))
    assert not recovered(small)[2].any()
    found = differences([digests[a] for a, _ in pairs], [digests[b] for _, b in pairs])
    assert [sorted(f) for f in found] == [sorted(np.setxor1d(digests[a], digests[b])) for a, b in pairs]


def test_successors_of_far_apart_ids(spark):
    ids = [3, 4, 300, 70_000, 70_001, 5_000_000_000, 2**61]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    assert {r["doc_id"]: r["next_text"] for r in with_next_text(rows).collect()} == {i: f"text {n}" for i, n in zip(ids, ids[1:] + ids[:1])}


def test_hashing_many_texts_takes_little_memory():
    tracemalloc.start()
    try:
        assert sum(len(s) for s in shingle_sets(["some words of a text " * 500] * 500, 5)) == 5 * 500
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_sketches_tell_long_texts_apart(spark):
    """Sets of any two sizes differ in at least as many shingles as their sketches in bits, and unrelated ones in too many to be similar."""
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 9000, dtype=np.uint64))
    sets = [base, base[:8000], base[300:], rng.integers(0, 2**63, 9000, dtype=np.uint64), base[:4000], base[:3], base[:0]]
    pairs = [(i, j, sketch(a).tolist(), sketch(b).tolist()) for i, a in enumerate(sets) for j, b in enumerate(sets)]
    found = spark.createDataFrame(pairs, "i int, j int, a array<bigint>, b array<bigint>").select("i", "j", bits_apart(F.col("a"), F.col("b")).alias("apart"))
    apart = {(i, j): n for i, j, n in found.collect()}
    assert all(n <= len(np.setxor1d(sets[i], sets[j])) for (i, j), n in apart.items())
    assert all(175 * apart[3, j] > 25 * (len(sets[3]) + len(sets[j])) for j in (0, 1, 2))


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(6):
        base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += texts[-5:]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(near_duplicates(corpus(spark, texts)))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_tokens_equal_direct_encoding_and_decode_exactly(spark):
    texts = ODD + ["it's  we'll   'sorry 12ab\t\n x", "  a b", "<|endoftext|>!'s"]
    ranks = read_ranks()
    encoded = encode_texts(corpus(spark, texts), ranks)
    got = by_id(encoded.withColumn("bytes", decode_tokens("token_ids", ranks)))
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == encoding(ranks, SPLIT_PATTERN).encode_ordinary(text or "")
        assert bytes(got[i]["bytes"]) == (text or "").encode()


def test_words_of_large_batches_are_numbered_in_parts(monkeypatch):
    monkeypatch.setattr(tokens, "NUMBERED_WORDS", 100)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "words": [[f"w{i}", " a"] * (i % 7) for i in range(50)]})
    parts = [r for b in tokens.numbered_texts(iter([batch])) for r in b.to_pylist()]
    assert len(parts) > 2 and max(r["n"] for r in parts) < 120
    assert [i for r in parts for i in r["ids"]] == list(range(50))
    asked = {b.column("batch")[0].as_py(): b.column("word").to_pylist() for b in tokens.distinct_words(iter([batch]))}
    back = [asked[r["batch"]][w] for r in parts for w in tokens._unpack(r["numbers"], r["n"])]
    assert back == [w for text in batch.column("words").to_pylist() for w in text]


def test_packing_loses_no_token(spark):
    rng = np.random.default_rng(5)
    docs = [(i, rng.integers(0, 60000, n).tolist()) for i, n in enumerate([0, 1, 16, 17, 200, 5, 5, 11, 9, 7])] + [(99, None)]
    rows = pack_tokens(spark.createDataFrame(docs, "doc_id long, token_ids array<int>"), length=16).collect()
    back = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == 16 and r["position_resets"] == r["cu_lengths"][:-1]
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["cu_lengths"], r["cu_lengths"][1:]):
            back.setdefault(doc, []).append((start, ids[a:b].tolist()))
    for doc, ids in docs:
        assert sum((part for _, part in sorted(back.get(doc, []))), []) == (ids or [])


def test_packed_texts_decode_to_the_texts(spark):
    ranks, texts = read_ranks(), ODD + ["Some words.", "Some more words than fit one row of eight tokens, here."]
    parts = {}
    for r in pack_texts(corpus(spark, texts), ranks, length=8, pool_tokens=20).collect():
        ids = np.frombuffer(r["ids"], "<u2").tolist()
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["cu_lengths"], r["cu_lengths"][1:]):
            parts.setdefault(doc, []).append((start, ids[a:b]))
    for i, text in enumerate(texts):
        assert encoding(ranks, SPLIT_PATTERN).decode(sum((p for _, p in sorted(parts.get(i, []))), [])) == (text or "")
    assert pack_texts(corpus(spark, texts).limit(0), ranks).count() == 0


def test_best_fit_takes_the_tightest_row():
    lengths = np.random.default_rng(6).integers(1, 65, 500)
    open_rows = []
    for n in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(open_rows) if room >= n]
        if fitting:
            open_rows[min(fitting, key=lambda i: open_rows[i])] -= n
        else:
            open_rows.append(64 - n)
    rows = best_fit(lengths, 64)
    assert len(rows) == len(open_rows) and all(lengths[r].sum() <= 64 for r in rows)
    assert sorted(i for r in rows for i in r) == list(range(500))


def test_quality_beats_always_good_on_unseen_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality_model(docs.filter("doc_id % 3 != 1"), labels.filter("doc_id % 3 != 1"))
    rows = score_quality(docs, model).join(labels, "doc_id").filter("doc_id % 3 = 1").select("quality", "quality_score").collect()
    assert np.mean([(r["quality_score"] >= 0.5) == r["quality"] for r in rows]) > 0.97
    assert all(0 <= r["quality_score"] <= 1 for r in score_quality(corpus(spark, ODD), model).collect())


def test_language_uses_text_and_declaration(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    model = train_trigrams(docs.selectExpr("doc_id AS id", "text", "lang"))
    pages = docs.selectExpr("doc_id AS id", "text", "CAST(NULL AS string) AS declared", "source AS host", "lang")
    found = identify_languages(pages, model).withColumnRenamed("id", "doc_id").join(docs, "doc_id").select("language", "lang").collect()
    assert np.mean([r["language"] == r["lang"] for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None, "en", "a.example"), (2, "12 34", None, None)], "id long, text string, declared string, host string")
    assert {r["language"] for r in identify_languages(odd, model).collect()} == {"und"}
    assert identify_languages(odd.limit(0), model).count() == 0


def test_language_model_prefers_the_order_it_learned(spark):
    cycle = "one two three four five six seven eight".split()
    texts = [" ".join(cycle[(i + k) % 8] for k in range(400)) for i in range(60)]
    rng = random.Random(7)
    shuffled = " ".join(rng.sample(texts[0].split(), 400))
    docs = corpus(spark, texts)
    got = by_id(score_texts(corpus(spark, [texts[0], shuffled, None]), train_masked_model(docs)))
    assert got[0]["mean_log_likelihood"] > got[1]["mean_log_likelihood"] + 0.5
    assert (got[2]["n_tokens"], got[2]["log_likelihood"], got[2]["mean_log_likelihood"]) == (0, 0.0, None)


def test_rare_language_is_learned_from_a_large_corpus(spark):
    texts = spark.range(40_000).selectExpr("id", "if(id % 20000 = 7, 'zażółć gęślą jaźń', 'plain words here') AS text", "if(id % 20000 = 7, 'pl', 'en') AS lang")
    assert train_trigrams(texts).languages == ["en", "pl", "und"]


def test_words_at_every_place_are_learned(spark):
    docs = corpus(spark, ["one two three four " * 100] * 60)
    mean = score_texts(docs, train_masked_model(docs)).first()["mean_log_likelihood"]
    assert mean > np.log(1 / 4) + 0.1


@pytest.mark.parametrize("sent", [0, 2**18])
def test_every_word_keeps_its_own_count(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "SENT_WORDS", sent)
    texts = [" ".join(f"w{i}" for i in range(k, 300_000, 30)) for k in range(30)] + ["w7 " * 50 + "w8"]
    docs = corpus(spark, texts)
    counts = count_words(docs)
    assert counts.count() == 300_000 and counts.agg({"n": "sum"}).first()[0] == 300_051
    model = language_model.MaskedModel(language_model.start_model(counts), counts)
    # Alone in a text, words differ by their class and their count only; the start bias makes the class's part cancel.
    model.words.weights[2][:] = 0
    got = by_id(score_texts(corpus(spark, ["w7", "w8", "w9", "w10", "new", "", None]), model))
    likelihood = [got[i]["log_likelihood"] for i in range(7)]
    want = np.log(np.array([51, 2, 1, 1, 0]) + 0.5)
    assert np.array(likelihood[:5]) - likelihood[2] == pytest.approx(want - want[2], abs=1e-3)
    assert likelihood[5:] == [0, 0]


def test_captures_meet_entries_valid_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = [("spam", "bad.example", day(2), True), ("spam", "bad.example", day(5), False), ("spam", "bad.example", day(8), True),
               ("adult", "site.example/x", day(1), True), ("adult", None, day(1), True), ("spam", "bad.example", day(2), True)]
    captures = [(n, "https://www.Bad.example/a?b", day(n)) for n in (1, 2, 4, 5, 9)] + [
        (20, "http://site.example/x/y", day(3)), (21, "http://site.example/xy", day(3)), (22, None, day(3)), (23, "http://bad.example", None)]
    found = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, added boolean"))
    assert {r["page_id"]: r["lists"] for r in found.collect() if r["listed"]} == {2: ["spam"], 4: ["spam"], 9: ["spam"], 20: ["adult"]}
    assert found.count() == len(captures)


def test_captures_match_brute_force(spark, monkeypatch):
    """Made-up logs with repeated, opposite and missing changes, judged capture by capture."""
    monkeypatch.setattr(url_lists, "BROADCAST_INTERVALS", 3)
    rng = random.Random(5)
    day = lambda: dt.datetime(2024, 1, rng.randint(1, 9))
    names = ["a.example", "b.a.example", "example", "b.a.example/x", "a.example/x/y", "other.test", None]
    changes = [(rng.choice(["ads", "spam"]), rng.choice(names), day(), rng.random() < 0.6) for _ in range(60)]
    changes += changes[:5] + [("ads", "example", None, True), (None, "example", day(), True)]
    hosts = ["a.example", "B.a.Example", "c.other.test", "notexample", "example"]
    captures = [(i, f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/x/y?z', '/xx'])}", day()) for i in range(200)]
    captures += [(200, None, day()), (201, "", day()), (202, "http://a.example", None)]

    def valid(listed, name, then):
        past = [(when, not added) for l, n, when, added in changes if (l, n) == (listed, name) and when and when <= then]
        return bool(past) and not max(past)[1]

    def covers(name, url):
        host, _, path = url.lower().split("://")[1].split("?")[0].partition("/")
        if "/" in name:
            return f"{host}/{path}/".startswith(name + "/")
        return f".{host}".endswith("." + name)

    want = {i: sorted({(l, n) for l in ("ads", "spam") for n in names if url and then and n and covers(n, url) and valid(l, n, then)}) for i, url, then in captures}
    found = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("list", F.lit("clash")),
                           spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, added boolean").withColumn("url", F.lit("clash"))).collect()
    assert {r["page_id"]: (r["listed"], r["lists"], r["entries"]) for r in found} == {
        i: (bool(x), sorted({l for l, _ in x}), sorted({n for _, n in x})) for i, x in want.items()}
    assert len(found) == len(captures) and any(want.values())


def test_empty_tables_give_empty_results(spark):
    none = corpus(spark, ["x"]).filter("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (find_contamination(none, items), scan_licenses(none), fingerprint_documents(none), near_duplicates(none),
                  encode_texts(none, read_ranks()), score_texts(none, train_masked_model(none)), score_quality(none, None)):
        assert found.count() == 0
    assert not find_contamination(corpus(spark, ["some words"]), items).first()["contaminated"]
