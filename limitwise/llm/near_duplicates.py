"""Near-duplicate documents by a multi-index Hamming join of minhash signatures.

A signature has 72 symbols of 11 bits, one per minhash. Two texts whose word
shingles overlap by 80 % differ in about a fifth of them. The symbols form 12
chunks of 6; if two signatures differ in at most 23 symbols, then by the
pigeonhole principle some chunk holds at most one difference. So each chunk is
indexed 6 times, each time without one of its symbols, and every such pair
shares a key. At exactly 80 % overlap a pair shares no key with a probability
of 3 in a million, less above it.

Documents with equal shingle sets are one class with one representative.
Among representatives that share a key, each is first compared with two
leaders of the key, which joins large groups of copies without comparing all
their pairs. Only members that are still apart from the largest component of
their key are then compared with the others: pair by pair where they are few,
in blocks where they are many, so that no task holds a whole group and no
table its pairs. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from limitwise.llm.words import min_hashes, shingle_set, similar
from limitwise.operators.components import connected_components
from limitwise.session import stored

CHUNKS = 12
CHUNK_SYMBOLS = 6
SYMBOL_BITS = 11
PLANES = 4
# Of the first 64 symbols, compared by their low 4 bits, at most this many may
# differ. At 80 % overlap 12 do on average; 30 is beyond five deviations.
MAX_DIFFERENT = 30

# Documents of a group on either side of a block; larger groups are compared in blocks.
BLOCK = 256
# Within a block, sketches of this many bins decide which pairs are compared in full.
SKETCH_BINS = 512

_SYMBOLS = CHUNKS * CHUNK_SYMBOLS
_MULTIPLIERS = np.random.default_rng(20).integers(0, 2**63, _SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = (np.uint64(1) << np.arange(64, dtype=np.uint64))[None, :]


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Index keys: for each chunk and each of its symbols, the chunk without that symbol."""
    chunks = symbols.reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = np.empty((CHUNK_SYMBOLS, CHUNKS), np.uint64)
    shifts = np.arange(CHUNK_SYMBOLS - 1, dtype=np.uint64) * np.uint64(SYMBOL_BITS)
    for left_out in range(CHUNK_SYMBOLS):
        rest = np.delete(chunks, left_out, axis=1) << shifts
        tag = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out)
        keys[left_out] = np.bitwise_or.reduce(rest, axis=1) | tag << np.uint64(SYMBOL_BITS * (CHUNK_SYMBOLS - 1))
    return keys.ravel().view(np.int64)


def bit_planes(symbols: np.ndarray) -> np.ndarray:
    """Bit p of the first 64 symbols as one integer, for the lowest bits p."""
    bits = symbols[None, :64] >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    return (bits * _PLACES).sum(axis=1, dtype=np.uint64).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Shingles dealt into SKETCH_BINS bins: 16 bits of the smallest hash in each, 0 in empty ones."""
    mixed = np.sort(shingles * _MULTIPLIERS[0])
    filled, first = np.unique(mixed // np.uint64(2**64 // SKETCH_BINS), return_index=True)
    bins = np.zeros(SKETCH_BINS, np.uint16)
    bins[filled.astype(np.int64)] = mixed[first].astype(np.uint16) | np.uint16(1)
    return bins


def may_be_similar(sketches: np.ndarray, own: np.ndarray, percent: int) -> np.ndarray:
    """Which sketches agree with `own` in as many bins as the similarity needs, less five deviations."""
    used = np.maximum(((sketches > 0) | (own > 0)).sum(axis=1), 1)
    share = percent / 100
    return ((sketches == own) & (own > 0)).sum(axis=1) >= share * used - 5 * np.sqrt(share * (1 - share) * used)


def _signer(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, counts, keys, planes = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                counts.append(len(shingles))
                sets.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    symbols = min_hashes(shingles, _MULTIPLIERS) >> np.uint64(8) & np.uint64(2**SYMBOL_BITS - 1)
                    keys.append(chunk_keys(symbols))
                    planes.append(bit_planes(symbols))
                else:
                    keys.append(None)
                    planes.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(planes, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "keys", "planes"],
            )

    return sign


def _confirmer(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, left = None, None
            linked = []
            for a, text_a, text_b in zip(*(batch.column(i) for i in (0, 2, 3)), strict=True):
                if a != last:
                    last, left = a, shingle_set(text_a.as_py(), width)
                linked.append(similar(left, shingle_set(text_b.as_py(), width), percent))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _plausible(left: str, right: str, percent: int) -> Column:
    """Sizes and signatures leave a chance of reaching the similarity."""
    differ = reduce(
        lambda x, y: x.bitwiseOR(y),
        (F.col(f"{left}.planes")[p].bitwiseXOR(F.col(f"{right}.planes")[p]) for p in range(PLANES)),
    )
    n, m = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return (F.bit_count(differ) <= MAX_DIFFERENT) & (100 * n >= percent * m) & (100 * m >= percent * n)


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmer(width, percent), "a long, b long")


def _apart(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, id, component, largest) for keys whose members are in several components; largest: that of most members."""
    placed = shared.select("key", "id").join(labels.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("key", "id", F.coalesce("component", "id").alias("component"))
    largest = (
        placed.groupBy("key", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1")
        .select("key", "largest")
    )
    return placed.join(largest, "key")


def _cross_pairs(apart: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs (a, b) that share a key but no component."""
    return (
        apart.filter("component != largest")
        .alias("l")
        .join(apart.alias("r"), F.col("l.key") == F.col("r.key"))
        .filter("l.component != r.component and (r.component = r.largest or l.id < r.id)")
        .filter(_plausible("l", "r", percent))
        .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
        .distinct()
    )


def _cross_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents outside the largest component of a group and all of the group.

    members: (largest, id, component, text, n_apart, n_all). Both sides are
    dealt into blocks, and every pair of blocks is one small task. Pages that
    share a template but too little else are told apart by their sketches.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        inner, outer = rows[~rows["outside"]], rows[rows["outside"]]
        found: list[tuple[int, int]] = []
        if len(inner) and len(outer):
            sets = [shingle_set(text, width) for text in inner["text"]]
            sketches = np.stack([sketch(one) for one in sets])
            ids, components = inner["id"].tolist(), inner["component"].to_numpy()
            for a, component, text in zip(outer["id"], outer["component"], outer["text"], strict=True):
                own = shingle_set(text, width)
                # One link to each component is enough to join it.
                joined = {component}
                for i in np.flatnonzero(may_be_similar(sketches, sketch(own), percent) & (components != component)):
                    if components[i] not in joined and similar(own, sets[i], percent):
                        joined.add(components[i])
                        found.append((a, ids[i]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks_outside = F.greatest(F.ceil(F.col("n_apart") / BLOCK), F.lit(1)).cast("int")
    blocks_all = F.ceil(F.col("n_all") / BLOCK).cast("int")
    dealt = F.xxhash64("id")
    one = members.select(
        "largest", "id", "component", "text", F.lit(False).alias("outside"),
        F.pmod(dealt, blocks_all).cast("int").alias("inner"), F.explode(F.sequence(F.lit(0), blocks_outside - 1)).alias("outer"),
    )
    other = members.filter("component != largest").select(
        "largest", "id", "component", "text", F.lit(True).alias("outside"),
        F.explode(F.sequence(F.lit(0), blocks_all - 1)).alias("inner"), F.pmod(dealt, blocks_outside).cast("int").alias("outer"),
    )
    return one.union(other).groupBy("largest", "inner", "outer").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by similar word-shingle sets.

    Two documents are linked when 100 * |intersection| >= percent * |union| of
    their shingle sets. Returns (id, n_shingles, component_id) per input row;
    component_id is the smallest id that links lead to, the row's own
    included. Documents without words have 0 shingles and stay alone. Rows
    that share an id count as one document. Rows without an id come back with
    a null component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(
        texts.mapInArrow(
            _signer(shingle_words),
            "id long, n_shingles long, set_key binary, keys array<long>, planes array<long>",
        ),
        "signatures",
    )
    classes = signed.filter("set_key is not null and id is not null").groupBy("set_key").agg(F.min("id").alias("id"))
    texts = texts.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"])
    heads = stored(
        signed.join(classes, ["set_key", "id"], "left_semi").dropDuplicates(["id"]).drop("set_key"), "class_heads"
    )

    members = heads.select("id", F.explode("keys").alias("key"))
    leaders = (
        members.groupBy("key")
        .agg(F.min("id").alias("first"), F.min(F.struct(F.xxhash64("id").alias("h"), "id")).alias("other"), F.max("id").alias("last"))
        .filter("first < last")
        .select("key", "first", F.col("other.id").alias("other"))
    )
    shared = stored(members.join(leaders, "key"), "shared_keys")
    facts = heads.select("id", "n_shingles", "planes")
    stars = (
        shared.select("id", F.explode(F.array("first", "other")).alias("leader"))
        .filter("id != leader")
        .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        .distinct()
    )
    stars = (
        stars.join(facts.alias("l"), F.col("a") == F.col("l.id"))
        .join(facts.alias("r"), F.col("b") == F.col("r.id"))
        .filter(_plausible("l", "r", percent))
        .select("a", "b")
    )
    stars = stored(stars, "leader_pairs")
    links = stored(_linked(stars, texts, shingle_words, percent), "leader_links")
    labels = connected_components(links)

    apart = stored(_apart(shared, labels).join(facts, "id"), "keys_apart")
    attached = apart.groupBy("largest", "id").agg(F.first("component").alias("component"))
    groups = attached.groupBy("largest").agg(
        F.count_if(F.col("component") != F.col("largest")).alias("n_apart"), F.count(F.lit(1)).alias("n_all")
    )
    groups = stored(groups.filter(F.col("n_all") > BLOCK), "large_groups")
    few = _cross_pairs(apart.join(groups, "largest", "left_anti"), percent).join(stars, ["a", "b"], "left_anti")
    many = _cross_links(attached.join(groups, "largest").join(texts, "id"), shingle_words, percent)
    more = stored(_linked(stored(few, "other_pairs"), texts, shingle_words, percent).union(many), "other_links")
    if more.head(1):
        labels = connected_components(links.union(more))

    grouped = classes.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component")
    )
    return signed.join(grouped, "set_key", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )
