"""Learned scores against plain computations, and archives of pages that share an id. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from limitwise.llm import quality_ranking, reports
from limitwise.llm.host_reputation import host_reputations, judge_urls
from limitwise.llm.warc import read_archives, write_archives


def test_weights_make_the_pairs_most_likely():
    draw = np.random.default_rng(4)
    table = draw.normal(size=(300, 4))
    good = table @ [2.0, -1.0, 0.0, 0.5] + draw.logistic(size=300) > 0
    ranking = quality_ranking.fit_ranking(table, good, seed=3)
    pairs = np.random.default_rng(3)
    n = quality_ranking.PAIRS_PER_DOCUMENT * len(table)
    first, second = table[good], table[~good]
    differences = first[pairs.integers(0, len(first), n)] - second[pairs.integers(0, len(second), n)]
    scale = table.std(axis=0) + 1e-6

    def loss(weights):
        return np.log1p(np.exp(-differences @ weights)).mean() + quality_ranking.RIDGE / 2 * ((weights * scale) ** 2).sum()

    best = loss(ranking.weights)
    for step in np.vstack([np.eye(4), -np.eye(4)]) * 0.01:
        assert loss(ranking.weights + step) > best
    assert ranking.cut == pytest.approx(np.quantile(table @ ranking.weights, np.mean(~good)))


def test_words_tell_documents_apart(spark):
    rng = random.Random(5)
    words = {1: ["river", "garden", "letter", "window"], 0: ["jackpot", "casino", "voucher", "winner"]}
    rows = [(i, " ".join(rng.choices(words[i % 2], k=40))) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    ranking = quality_ranking.learn_ranking(docs, labels)
    scores = {r.id: r.score for r in quality_ranking.rank_documents(docs, ranking).collect()}
    assert min(scores[i] for i in range(101, 200, 2)) > max(scores[i] for i in range(100, 200, 2))
    assert scores[200] == scores[201]


def test_held_out_labels_are_never_learned_from(spark, tmp_path):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("plain words"), F.col("id")).alias("text"))
    scores = []
    for swapped in (False, True):
        quality = F.when(reports.held_out(), F.lit(int(swapped))).otherwise(F.col("doc_id") % 2).cast("int")
        folder = tmp_path / str(swapped)
        docs.write.parquet(str(folder / "documents.parquet"))
        docs.select("doc_id", quality.alias("quality")).coalesce(1).write.parquet(str(folder / "labels.parquet"))
        scores.append({r.doc_id: (r.held_out, round(r.score, 6)) for r in reports.document_quality(spark, str(folder)).collect()})
    assert scores[0].keys() == set(range(400)) and 40 < sum(held for held, _ in scores[0].values()) < 120
    assert scores[0] == scores[1]


def shrunk(counts, prior):
    """Posterior share and backing of each (allowed, pages), the prior's strength from how much the shares differ."""
    seen = {k: v for k, v in counts.items() if v[1]}
    excess = sum(n * (a / n - prior[k]) ** 2 - prior[k] * (1 - prior[k]) for k, (a, n) in seen.items())
    scale = sum((n - 1) * prior[k] * (1 - prior[k]) for k, (_, n) in seen.items())
    strength = 1 / min(max(excess / scale if scale else 0, 1 / 1000), 0.5) - 1
    return {k: ((a + strength * prior[k]) / (n + strength), n + strength) for k, (a, n) in counts.items()}


def test_reputations_equal_plain_shrinkage(spark):
    rng = random.Random(6)
    hosts = {f"{s}.{d}.{t}": (rng.randint(0, n), n) for t in ("com", "org", "co.uk") for d in "abcde" for s in ("www", "m") for n in [rng.choice([0, 2, 30])]}
    domains, suffixes = defaultdict(lambda: (0, 0)), defaultdict(lambda: (0, 0))
    for host, (allowed, pages) in hosts.items():
        domain = host.split(".", 1)[1]
        for table, key in ((domains, domain), (suffixes, domain.split(".", 1)[1])):
            table[key] = table[key][0] + allowed, table[key][1] + pages
    overall = (sum(a for a, _ in hosts.values()) + 1) / (sum(n for _, n in hosts.values()) + 2)
    by_suffix = shrunk(suffixes, dict.fromkeys(suffixes, overall))
    by_domain = shrunk(domains, {d: by_suffix[d.split(".", 1)[1]][0] for d in domains})
    expected = shrunk(hosts, {h: by_domain[h.split(".", 1)[1]][0] for h in hosts})
    rows = spark.createDataFrame([(h, a, n) for h, (a, n) in hosts.items()], "host string, allowed long, pages long")
    got = {r.host: (r.share, r.backing) for r in host_reputations(rows).collect()}
    assert got.keys() == expected.keys() and all(got[h] == pytest.approx(expected[h], rel=1e-9) for h in hosts)


def test_labelled_pages_block_their_host(spark):
    labels = [(f"https://bad.example.net/{i}", i == 0) for i in range(60)] + [(f"https://good.example.info/{i}", i > 0) for i in range(60)]
    labels = spark.createDataFrame([*labels, ("https://good.example.info/", None)], "url string, allowed boolean")
    pages = spark.createDataFrame(
        [(1, "https://bad.example.net/new"), (2, "https://good.example.info/new"), (3, "https://www.example.org/"), (4, None)], "page_id long, url string"
    )
    verdicts = {r.id: (r.rule, r.verdict) for r in judge_urls(pages, labels=labels).collect()}
    assert verdicts == {1: (None, "block"), 2: (None, "allow"), 3: ("org/", "allow"), 4: (None, "allow")}


def test_archived_pages_that_share_an_id_keep_their_payloads(spark):
    common, other = "a" * 2000, "b" * 2000
    rows = [(1, common), (1, other), (2, common), (2, common), (3, common), (3, None)]
    pages = spark.createDataFrame([(i, f"https://example.org/{i}", html) for i, html in rows], "page_id long, url string, html string")
    got = read_archives(write_archives(pages)).collect()
    digest = {text: sha1((text or "").encode()).hexdigest() for text in (common, other, None)}
    assert sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted(
        (i, digest[html], *(("revisit", 3) if html == common and i < 3 else ("response", None))) for i, html in rows
    )
