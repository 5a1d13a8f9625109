"""Template pages, large vector components and languages without a reference, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from limitwise.llm import near_duplicates
from limitwise.llm.quality_rules import judge_documents
from limitwise.llm.top_k import top_k
from limitwise.llm.words import shingle_set, similar


def test_sketches_keep_similar_pairs_and_drop_template_pages():
    rng = random.Random(6)
    template = [f"t{rng.randrange(10**6)}" for _ in range(300)]
    pages = [" ".join(template + [f"w{rng.randrange(10**6)}" for _ in range(100)]) for _ in range(60)]
    copies = [" ".join(w if rng.random() > 0.015 else f"x{rng.random()}" for w in pages[i].split()) for i in range(60)]
    sets = [shingle_set(text, 5) for text in pages + copies + ["one", "one two three"]]
    sketches = np.stack([near_duplicates.sketch(one) for one in sets])
    passed = 0
    for i, own in enumerate(sets):
        likely = near_duplicates.may_be_similar(sketches, sketches[i], 80)
        alike = np.array([similar(own, other, 80) for other in sets])
        assert likely[alike].all()
        passed += (likely & ~alike).sum()
    assert passed < 0.05 * len(sets) ** 2


def test_template_pages_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(7)
    template = [f"t{rng.randrange(10**6)}" for _ in range(150)]
    texts = [" ".join(template + [f"w{rng.randrange(10**6)}" for _ in range(60)]) for _ in range(120)]
    texts += [text + " more" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.id: row.component_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i % 120 for i in range(140)}


def test_scores_of_large_components_are_exact(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([1e6, -1e6, 0.3, 999_999.996]) * rng.random() for _ in range(5)]) for i in range(80)]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=3).collect()
    whole = {i: [math.floor(256 * c) for c in vector] for i, vector in rows}
    for query in range(0, 80, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[i], strict=True)), i) for i in whole if i != query)
        assert sorted((r.rank, r.id, r.score) for r in got if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:3])]


def test_languages_without_a_reference_are_kept(spark):
    rng = random.Random(9)
    letters = {"ru": "абвгдежзиклмнопрст", "hi": "कखगघचछजझटठडढणतथद", "en": "abcdefghijklmnop", None: "qrstuvwxyz"}
    rows = []
    for lang, alphabet in letters.items():
        for _ in range(15):
            words = ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(90)]
            if lang == "en":
                words = [word for pair in zip(words, rng.choices(["the", "of", "and"], k=90), strict=True) for word in pair]
            rows.append((len(rows), lang, " ".join(words)))
    rows.append((len(rows), "en", " ".join("X" + str(rng.random()) for _ in range(90))))
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    assert [row.id for row in got if not row.kept] == [len(rows) - 1]
    assert all((row.word_distance is None) == (rows[row.id][1] != "en") for row in got)
