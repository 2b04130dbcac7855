"""Source divergence, vector codes and language identification against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language_id, source_divergence, vector_codes
from starmart.llm.frames import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def divergence(rows: list[tuple]) -> set[tuple]:
    """What compare_sources returns for (text, lang, source) rows, by plain loops."""
    counts: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall(_lower(text or ""))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    result = set()
    for lang, holding in documents.items():
        kept = sorted(t for t, n in holding.items() if n >= 3)
        of = {s: [c[t] for t in kept] for (x, s), c in counts.items() if x == lang}

        def share(row):
            return [1 + 10 ** 9 * (n + 1) // (sum(row) + len(kept)) for n in row]
        shares = {s: share(row) for s, row in of.items()}
        every = share([sum(c) for c in zip(*of.values())]) if kept else []
        for s in of:
            pair = [(o, sum((p - q) ** 2 // q for p, q in zip(shares[s], shares[o]))) for o in of if o != s]
            term = [(t, (p - q) ** 2 // q) for t, n, p, q in zip(kept, of[s], shares[s], every) if n and p > q]
            for part, items in (("pair", pair), ("term", term)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                result |= {(lang, s, part, i, v, r) for r, (i, v) in enumerate(items, 1)
                           if part == "pair" or r <= 200}
    return result


def _odd_sources() -> list[tuple]:
    pick = random.Random(4)
    words = ["Alpha", "bèta", "日本", "x", "ÉTÉ", "été", "z1z", "q\u0000r", "long" * 50]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 12))), pick.choice(["en", "fr", None]),
             pick.choice(["a", "b", "ß", None])) for _ in range(60)]
    return rows + [(None, "en", "silent"), ("", "xx", "alone"), ("rare words", "yy", "a"), rows[0], rows[0]]


def test_source_divergence_equals_plain_loops(spark):
    rows = _odd_sources()
    docs = spark.createDataFrame([(*r, 1, "i") for r in rows], "text string, lang string, source string, n int, item string")
    got = source_divergence.compare_sources(docs).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == divergence(rows)
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


def test_source_divergence_counts_terms_with_one_python_step(spark, capsys):
    docs = spark.createDataFrame([("red sea", "en", "a")] * 3, "text string, lang string, source string")
    source_divergence.term_counts(docs, 3).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_source_divergence_of_whole_tables(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    want = divergence([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    assert {tuple(r) for r in source_divergence.document_source_divergence(spark, sf0001).collect()} == want


def codes(rows: list[tuple]) -> tuple[dict, str]:
    """vec_id -> (code, error) of (vec_id, vector) rows and the hash of all entries, by plain loops."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(4096 * x) for x in v] for _, v in kept]
    size = len(whole[0]) // 8
    parts = [[v[p * size:(p + 1) * size] for v in whole] for p in range(8)]
    digits, errors, entries_text = [""] * len(kept), [0] * len(kept), []
    for part in parts:
        books = [list(v) for v in part[:16]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(books))
        for _ in range(6):
            owned = defaultdict(list)
            for v in part:
                owned[nearest(v)[1]].append(v)
            for i, vs in owned.items():
                books[i] = [sum(c) // len(vs) for c in zip(*vs)]
        for k, v in enumerate(part):
            error, i = nearest(v)
            digits[k] += f"{i:02x}"
            errors[k] += error
        entries_text += [str(x) for e in books for x in e]
    return ({i: (d, e) for (i, _), d, e in zip(kept, digits, errors)},
            hashlib.sha256(",".join(entries_text).encode()).hexdigest())


@pytest.mark.parametrize("n", [1, 9, 300])
def test_vector_codes_equal_plain_loops(spark, n):
    pick = random.Random(n)
    # Few different values make many ties.
    rows = [(i, [pick.choice([-1.5, -0.2, 0.0, 0.3, 2.0]) for _ in range(16)], pick.choice(["a", "b", None]))
            for i in range(n)]
    rows += [(1000, None, "a"), (1001, [None] * 16, "a"), (1002, [math.nan] * 16, "b"), (1003, [math.inf] + [0.0] * 15, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").withColumn("code", F.lit(1))
    want, books = codes([(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v, _ in rows])
    got = vector_codes.compress_vectors(df).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {books}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += want.get(i, (0, 0))[1]
    assert all(r.label_error == by_label[rows[r.vec_id][2]] for r in got)


def test_vector_codes_of_whole_tables(spark, sf0001):
    rows = [tuple(r) for r in read_table(spark, sf0001, "embeddings").select("vec_id", "embedding").collect()]
    want, books = codes(rows)
    got = vector_codes.embedding_codes(spark, sf0001).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {books}


def test_vector_codes_without_a_usable_vector(spark):
    df = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label string")
    assert vector_codes.compress_vectors(df).count() == 0
    assert vector_codes.compress_vectors(df.limit(0)).count() == 0


def test_entry_tree_finds_the_nearest_entry_of_the_lowest_number():
    pick = np.random.default_rng(3)
    for spread in (2, 5000):
        entries = pick.integers(-spread, spread, (40, 3))
        points = pick.integers(-spread, spread, (500, 3))
        distance = ((points[:, None] - entries) ** 2).sum(axis=2)
        number, best = vector_codes.EntryTree(entries, np.arange(40)).nearest(points)
        assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


ENGLISH = "the weather is nice and we walk through the old town with our friends this morning".split()
GERMAN = "das wetter ist schön und wir gehen heute mit unseren freunden durch die alte stadt".split()


def test_languages_of_words_in_a_text_that_switches(spark):
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(words, k=30)), lang)
            for i in range(40) for words, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "no label", None)], "doc_id int, text string, lang string")
    model = language_id.train_languages(docs)
    mixed = ENGLISH[:8] + GERMAN[3:]
    asked = spark.createDataFrame(
        [(1, " ".join(mixed), "x"), (2, "12 - !", "x"), (3, None, "x"), (4, "", "x"), (5, " ".join(ENGLISH * 3000), "x")],
        "doc_id int, text string, language string")
    got = {r.doc_id: r for r in language_id.identify_languages(asked, model, by_word=True).collect()}
    assert got[1].word_languages == ["en"] * 8 + ["de"] * (len(GERMAN) - 3)
    assert [got[i].language for i in (2, 3, 4, 5)] == ["und", "und", "und", "en"]
    assert all(0 <= r.language_score <= 1 for r in got.values())


def test_forward_backward_equals_all_paths():
    pick = np.random.default_rng(1)
    fit, follow = pick.random((4, 3)) + 0.1, pick.random((3, 3)) + 0.1
    want = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = math.prod(fit[t, s] for t, s in enumerate(path)) * math.prod(follow[a, b] for a, b in zip(path, path[1:]))
        want[range(4), path] += weight
    chains = language_id.Chains(np.array([4]))
    got = language_id.shares(*chains.forward_backward(fit, follow))
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_languages_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id int, text string, lang string")
    model = language_id.train_languages(docs)
    assert [r.language for r in language_id.identify_languages(docs, model).collect()] == ["und"]


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(
        read_table(spark, sf001, "documents").select("doc_id", "lang", "text"), "doc_id")
    asked = found.where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    assert asked.where("lang = lang_pred").count() >= 0.95 * asked.count() > 0
