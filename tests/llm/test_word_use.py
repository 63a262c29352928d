"""Source audit, spelling variants and repeated passages against brute-force versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tarmac.llm import repeats, spelling
from tarmac.llm.divergence import audit_sources
from tarmac.llm.repeats import remove_repeats
from tarmac.llm.spelling import spelling_variants

SYLLABLES = "ba co di fu gé lo mi nu pa rö st".split()
ODD = [None, "", "  \n ", "x", "?!", "É é ß 東京 🙂", "word " * 3000]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_utf8(text):
    return text.encode()


def audited(rows, least_docs, ranks):
    """The audit, worked out word by word."""
    terms = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))) for text, lang, source in rows]
    out = []
    for lang in {lang for lang, _, _ in terms}:
        docs, total, groups = Counter(), Counter(), {}
        for x, source, words in terms:
            if x == lang:
                docs.update(set(words))
                total.update(words)
                groups.setdefault(source, Counter()).update(words)
        kept = [t for t in docs if docs[t] >= least_docs]

        def shares(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (n + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(total)
        for s in groups:
            pairs = [(other, sum(abs(p[s][t] - p[other][t]) for t in kept)) for other in groups if other != s]
            typical = [(t, p[s][t] - q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", typical, ranks)):
                found.sort(key=lambda x: (-x[1], by_utf8(x[0])))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("least_docs, ranks", [(2, 5), (1, 3), (1000, 5)])
def test_source_audit_matches_brute_force(spark, least_docs, ranks):
    rng = random.Random(5)
    vocabulary = [a + b + c for a in SYLLABLES for b in SYLLABLES[:4] for c in ("", "Xy", "ñ")]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None, ""])) for _ in range(80)]
    rows += [(t, "en", "odd") for t in ODD] + [("only here", "fr", "a"), (None, "it", "a"), ("", "it", "b")] + [rows[0]] * 3
    documents = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n long, term string").repartition(3)
    got = audit_sources(documents, least_docs, ranks)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == audited(rows, least_docs, ranks)
    assert audit_sources(documents.limit(0), least_docs, ranks).count() == 0


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + x + word[i:] for x in letters)
        yield from (word[:i] + x + word[i + 1:] for x in ["", *letters] if i < len(word))


def variants(texts, least_length, least_count, times):
    counts = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or "") for w in [lowered(w)])
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    letters, form, near = set("".join(words)), {}, {}
    for w, n in words.items():
        near[w] = {e for e in edits(w, letters) if e in words and e != w}
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= times * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("portion", [1 << 21, 7])
def test_spelling_variants_match_brute_force(spark, monkeypatch, portion):
    monkeypatch.setattr(spelling, "PORTION_BLOCKS", portion)
    rng = random.Random(6)
    base = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "Ärgernis", "Ñandúes"]
    words = []
    for w in base:
        words += [w] * rng.choice([1, 8, 60, 400])
        for _ in range(6):
            i = rng.randrange(len(w))
            words += [w[:i] + rng.choice(["", "e", "ÿ", w[i] * 2]) + w[i + 1:]] * rng.choice([1, 2, 7, 30])
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "5", "–"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + ODD
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "word long, text string, n long").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in spelling_variants(documents, 5, 2, 3).collect()}
    want = variants(texts, 5, 2, 3)
    assert any(form and root != form for form, root, *_ in want.values())
    assert got == want
    assert spelling_variants(documents.limit(0)).count() == 0


def without_repeats(rows, width):
    """Words before and after removal, by doc_id."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(words):
        w, gone = words[i], set()
        for at in range(len(w) - width + 1):
            window = tuple(w[at:at + width])
            if window in seen:
                gone |= set(range(at, at + width))
            seen.add(window)
        out[i] = (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))
    return out


@pytest.mark.parametrize("width, letters", [(20, 40), (20, 2), (6, 3), (3, 2)])
def test_repeated_passages_match_brute_force(spark, width, letters):
    rng = random.Random(width * letters)
    word = lambda: rng.choice(SYLLABLES[:letters]) + rng.choice(["", "A", "a"][:letters])
    prose = lambda n: [word() for _ in range(n)]
    shared = [prose(rng.randint(width - 2, 4 * width)) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [p for _ in range(rng.randint(1, 4)) for p in (prose(rng.randint(0, 2 * width)), rng.choice(shared)[rng.choice([0, 0, 3]):])]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += ODD + texts[:5] + texts[:2]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    documents = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, n long, node string").repartition(4)
    got = remove_repeats(documents, width).collect()
    assert {r["doc_id"]: (r["n_words"], sum(x["n"] for x in r["removed"]), r["kept"]) for r in got} == without_repeats(rows, width)
    assert len(got) == len(rows)


def test_repeated_rows_and_missing_ids_keep_one_result_each(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (1, passage), (None, "intro " + passage), (2, passage + " end"), (3, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found) == [(0, "intro " + passage), (1, ""), (1, ""), (2, "end"), (3, "")]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_texts_with_repeats_are_shuffled(spark, monkeypatch, capsys):
    texts = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (1, 1, "c"), (1, 1, "c"), (2, 1, "d")], "doc_id long, version int, text string")
    spans = spark.createDataFrame([(None, 2, [(0, 3)]), (1, 1, [(4, 5)])], "doc_id long, version int, spans array<struct<at: int, n: int>>")
    want = [("a", None), ("b", [(0, 3)]), ("c", [(4, 5)]), ("c", [(4, 5)]), ("d", None)]
    for most, apart in ((repeats.BROADCAST_TEXTS, True), (1, False)):
        monkeypatch.setattr(repeats, "BROADCAST_TEXTS", most)
        found = repeats.with_spans(texts, spans)
        found.explain()
        assert ("LeftAnti, BuildRight" in capsys.readouterr().out) == apart
        assert sorted((r["text"], r["spans"] and [tuple(x) for x in r["spans"]]) for r in found.collect()) == want
