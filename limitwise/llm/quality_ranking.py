"""Ranking documents by quality, learned from pairs of a good and a bad one.

Each document gets a score, a weighted sum of features of its whole text. The
weights are those under which good documents most plausibly beat bad ones
(Bradley-Terry): the chance that one beats another is the logistic function
of the difference of their scores. The share of bad documents among the
labelled ones then sets the score below which documents are dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents the model is fitted on at most, and pairs drawn for each.
SAMPLE_DOCUMENTS = 20_000
PAIRS_PER_DOCUMENT = 10
RIDGE = 1e-3
THRESHOLD = 0.3

_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of each class; letters beyond ASCII count as neither.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    bytes(range(97, 123)),
    b"0123456789",
    b".,;:!?'\"()-",
    b"#*$%&|<>{}[]\\/_=+~^@`",
)
_CLASS_OF = np.zeros((256, len(_BYTE_CLASSES)))
for _at, _members in enumerate(_BYTE_CLASSES):
    _CLASS_OF[list(_members), _at] = 1
# Words are counted in this many groups, chosen by a hash.
WORD_GROUPS = 64
N_FEATURES = len(_BYTE_CLASSES) + 8 + WORD_GROUPS
# Pairs whose feature differences are in memory at once.
_PAIRS_AT_ONCE = 20_000


def features(text: str | None) -> np.ndarray:
    """Shares of characters and words, and averages, over the whole text; all zero without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(N_FEATURES)
    characters = len(data)
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF / characters
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    counts = Counter(words)
    distinct = len(counts)
    groups = np.bincount([crc32(word) % WORD_GROUPS for word in counts], np.fromiter(counts.values(), float, distinct), WORD_GROUPS)
    again = sum(map(bytes.__eq__, words, words[1:]))
    return np.array([
        *np.sqrt(classes),
        np.log1p(len(words)),
        np.log(characters / len(words)),
        distinct / len(words),
        # A long text repeats more of its words, whatever its quality.
        np.log(distinct) / np.log(len(words) + 1),
        again / len(words),
        np.sqrt(again / len(words)),
        len(set(lines)) / len(lines),
        np.log(len(words) / len(lines)),
        *np.sqrt(groups / len(words)),
    ])


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score at which a document is worth THRESHOLD."""

    weights: np.ndarray
    cut: float

    def score(self, table: np.ndarray) -> np.ndarray:
        """0 to 1, rising with the Bradley-Terry score."""
        margin = np.clip(table @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -50, 50)
        return 1 / (1 + np.exp(-margin))


def fit_ranking(table: np.ndarray, good: np.ndarray, seed: int = 7) -> Ranking:
    """Weights from pairs of a good and a bad row; without both kinds every document is worth the same."""
    better, worse = table[good], table[~good]
    if not len(better) or not len(worse):
        return Ranking(np.zeros(table.shape[1]), -1.0)
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_DOCUMENT * len(table)
    winners, losers = draw.integers(0, len(better), n), draw.integers(0, len(worse), n)
    scale = table.std(axis=0) + 1e-6
    weights = np.zeros(table.shape[1])
    for _ in range(30):
        gradient, curvature = RIDGE * weights, RIDGE * np.eye(len(weights))
        for at in range(0, n, _PAIRS_AT_ONCE):
            some = slice(at, at + _PAIRS_AT_ONCE)
            differences = (better[winners[some]] - worse[losers[some]]) / scale
            wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -50, 50)))
            gradient = gradient - differences.T @ wrong / n
            curvature += (differences * (wrong * (1 - wrong))[:, None]).T @ differences / n
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    weights /= scale
    return Ranking(weights, float(np.quantile(table @ weights, np.mean(~good))))


def learn_ranking(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample: int = SAMPLE_DOCUMENTS,
) -> Ranking:
    """Fit on at most about `sample` documents with a label 0 or 1, chosen by a hash of their id.

    Only their features reach the driver.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    known = known.dropDuplicates(["id"])
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.list_(pa.float64()))], ["good", "features"])

    rows = texts.select("good", "text").mapInArrow(describe, "good int, features array<double>").toArrow()
    table = np.array(rows["features"].to_pylist(), np.float64).reshape(-1, N_FEATURES)
    return fit_ranking(table, rows["good"].to_numpy() == 1)


def rank_documents(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of each document: 0 to 1, higher for better texts.

    A null text counts as empty and is scored like one. Repeated rows come
    back as often as they occur; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([features(text) for text in batch.column("text").to_pylist()]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ranking.score(table))], ["id", "score"])

    return texts.mapInArrow(score, f"id {id_type}, score double")
