"""Near duplicates, top-k search, shards, url verdicts and archives against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from limitwise.llm import host_reputation, near_duplicates, sharding, warc
from limitwise.llm.top_k import top_k
from limitwise.operators.components import connected_components


def smallest_reachable(nodes, links):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in nodes}


def test_components_of_a_random_graph(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {node for a, b in links if a != b for node in (a, b)}
    assert got == smallest_reachable(nodes, [link for link in links if link[0] != link[1]])


def edited(rng, words, share):
    return [f"w{rng.randrange(10**6)}" if rng.random() < share else word for word in words]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 8])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(8)
    texts = []
    for size in (1, 2, 3, 5, 60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        texts += [" ".join(edited(rng, base, rng.random() * 0.12)) for _ in range(size)]
    texts += [texts[7], texts[7].upper(), "", None, " \n", "one", "ONE", "one two", "a b " * 50]
    rng.shuffle(texts)
    rows = [(i, text, "x", "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, component_id string, keys string")
    sets = {i: shingles(text) for i, text, *_ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    want = smallest_reachable(sets, links)
    assert Counter((r["id"], r["n_shingles"], r["component_id"]) for r in got) == Counter(
        (i, len(sets[i]), want[i]) for i in [*sets, 0]
    )


def test_top_k_equals_a_full_sort(spark):
    rng = np.random.default_rng(2)
    vectors = [row.tolist() for row in rng.normal(0, 0.4, (300, 16))]
    vectors[20:60] = [vectors[10]] * 40  # ties
    rows = list(enumerate(vectors)) + [(500, None), (550, [None] * 16), (600, [float("nan")] * 16), (650, [float("inf")] * 16), (700, [0.5])]
    got = top_k(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, id string"), F.col("vec_id") % 50 == 0)
    table = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in enumerate(vectors)} | {700: np.array([128] + [0] * 15)}
    want = []
    for query in (i for i in table if i % 50 == 0):
        best = sorted((-int(table[query] @ other), i) for i, other in table.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    few = top_k(spark.createDataFrame(list(enumerate(vectors[:3])), "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_smallest_capacity_equals_trying_all():
    rng = random.Random(6)
    for _ in range(60):
        sizes = [rng.randrange(0, 30) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 5)
        ends = [0, *np.cumsum(sizes).tolist()]
        tries = combinations([*range(len(sizes) + 1)] * shards, shards - 1)
        best = min(max(ends[b] - ends[a] for a, b in zip((0, *cut), (*cut, len(sizes)))) for cut in set(map(lambda c: tuple(sorted(c)), tries)))
        assert sharding.smallest_capacity(ends, shards) == best
        cuts = [0, *sharding.cut_evenly(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and max(ends[b] - ends[a] for a, b in zip(cuts, cuts[1:])) == best


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    rows = [(i, f"text {rng.randrange(1500)} " * 20, "x") for i in range(3000)] + [(i, "copy " * 40, "x") for i in range(3000, 4000)]
    rows += [(5000, None, "x"), (5001, "", "x"), (5000, None, "x")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 8).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    texts = {i: text for i, text, _ in rows}
    for row in got:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        homes[texts[row["id"]] or ""].add(row["shard"])
        assert row["size"] == len((texts[row["id"]] or "").encode()) + 16
    assert len(got) == len(rows) and all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    others = [size for shard, size in sizes.items() if shard not in homes["copy " * 40]]
    assert len(sizes) == 8 and max(others) < 1.05 * min(others)


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "https://WWW.Example.ORG/en/2?x": ("www.example.org", "/en/2", "org/", "allow"),
        "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.org?q=/": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(urls)]
    got = host_reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string, share string")).orderBy("id").collect()
    assert [row[1:5] for row in got] == list(urls.values())


def test_hosts_of_blocked_pages_lose_their_other_pages(spark):
    bad = [(i, f"http://bad.com/de/{i}") for i in range(200)] + [(900, "http://bad.com/x")]
    good = [(1000 + i, f"http://good.com/fr/{i}") for i in range(200)] + [(1900, "http://good.com/x"), (1901, "http://new.com/x")]
    judged = host_reputation.judge_urls(spark.createDataFrame(bad + good, "page_id long, url string"))
    verdicts = {row["id"]: row["verdict"] for row in judged.filter("rule is null").collect()}
    assert verdicts == {900: "block", 1900: "allow", 1901: "allow"}


def test_archives_round_trip(spark):
    rng = random.Random(7)
    copied = "<p>é" * 400
    pages = {i: "".join(rng.choices("ab\r\n\0é", k=rng.randint(0, 3000))) for i in range(60)}
    pages |= {70: copied, 71: copied, 75: copied, 80: "short", 81: "short", 90: None}
    rows = [(i, f"http://x/{i}\r\nWARC-Type: evil", html, "x") for i, html in pages.items()]  # a url that tries to add a header
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string"), file_bytes=9000)
    assert manifest.count() > 3 and manifest.agg(F.sum("records")).first()[0] == len(rows)
    got = {row["page_id"]: row for row in warc.read_archives(manifest).collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        target = 75 if i in (70, 71) else None
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == ("revisit" if target else "response", target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert sharding.shard_documents(docs).count() == 0
    assert host_reputation.judge_urls(pages).count() == 0
    assert warc.read_archives(warc.write_archives(pages)).count() == 0
    assert top_k(vectors, F.col("vec_id") % 50 == 0).count() == 0
