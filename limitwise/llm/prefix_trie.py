"""Which openings conversations share, as a trie of their turns.

Every distinct sequence of first turns is a node. Tasks insert their
conversations, batch by batch, into compact tries that store only the nodes
where conversations part or end. Such a node is hashed under one prefix of
its edge, at the depth divisible by the highest power of two, so the edge on
which a conversation leaves the trie is found in a number of look-ups that
grows with the logarithm of its length. The edges are then expanded and the
nodes of all batches merged by the digest of their turns. Texts never leave
the task that reads them, and no group of conversations is gathered: a
frequent opening is one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.session import stored


# A trie is closed and a new one begun after so many turns and conversations, which bounds a task's memory.
BATCH_TURNS = 200_000
_DIGEST = 16
_ROOT = bytes(_DIGEST)


def fattest(above: int, depth: int) -> int:
    """The number from above + 1 to depth that is divisible by the highest power of two."""
    return depth & -1 << (above ^ depth).bit_length() - 1


class Opening(NamedTuple):
    """A conversation's turns: digests of all its prefixes, joined, and the length of each text, both from the root on."""

    digests: bytes
    chars: list[int]

    def at(self, depth: int) -> bytes:
        return self.digests[depth * _DIGEST : (depth + 1) * _DIGEST]

    def shared(self, other: Opening, low: int, high: int) -> int:
        """The last depth from `low` to `high` at which both are equal; they are at `low`."""
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.at(middle) == other.at(middle) else (low, middle - 1)
        return low


class CompactTrie:
    """A z-fast trie: node i covers the depths above[i] + 1 to depth[i] of its opening."""

    def __init__(self):
        self.opening, self.depth, self.above, self.parent = [Opening(_ROOT, [0])], [0], [0], [0]
        self.ends: list[list] = [[]]
        self.handles: dict[bytes, int] = {}
        self.first_turns: dict[bytes, int] = {}
        self.size = 0

    def _hang(self, node: int, parent: int) -> None:
        """Hash a node under its handle and under the first turn of its edge."""
        above, opening = self.depth[parent], self.opening[node]
        self.parent[node], self.above[node] = parent, above
        self.handles[opening.at(fattest(above, self.depth[node]))] = node
        self.first_turns[opening.at(above + 1)] = node

    def _add(self, opening: Opening, depth: int, parent: int) -> int:
        for column, value in ((self.opening, opening), (self.depth, depth), (self.above, 0), (self.parent, 0), (self.ends, [])):
            column.append(value)
        self._hang(len(self.depth) - 1, parent)
        return len(self.depth) - 1

    def exit_node(self, opening: Opening) -> tuple[int, int]:
        """The node on whose edge a conversation leaves the trie or ends, and the depth up to which it agrees."""
        node, low, high = 0, 0, len(opening.chars) - 1
        last = high
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(opening.at(middle))
            if found is None:
                high = middle - 1
                continue
            depth = self.depth[found]
            if depth > last or self.opening[found].at(depth) != opening.at(depth):
                return found, opening.shared(self.opening[found], middle, min(depth, last))
            node = found
            low = depth
        child = self.first_turns.get(opening.at(low + 1)) if low < last else None
        if child is None:
            return node, low
        return child, opening.shared(self.opening[child], low + 1, min(self.depth[child], last))

    def insert(self, opening: Opening, conversation) -> None:
        node, depth = self.exit_node(opening)
        if depth < self.depth[node]:
            lower, opening_below = node, self.opening[node]
            del self.handles[opening_below.at(fattest(self.above[lower], self.depth[lower]))]
            node = self._add(opening_below, depth, self.parent[lower])
            self._hang(lower, node)
        if depth < len(opening.chars) - 1:
            node = self._add(opening, len(opening.chars) - 1, node)
        self.ends[node].append(conversation)
        self.size += len(opening.chars)

    def expand(self) -> Iterator[tuple]:
        """Rows (node, parent, depth, digest, chars, n_convs, smallest conversation, has children, ends), parents first."""
        order = sorted(range(len(self.depth)), key=self.depth.__getitem__)
        members = [len(ends) for ends in self.ends]
        smallest = [min(ends, default=None) for ends in self.ends]
        inner = [False] * len(order)
        for node in order[:0:-1]:
            parent = self.parent[node]
            members[parent] += members[node]
            smallest[parent] = smallest[node] if smallest[parent] is None else min(smallest[parent], smallest[node])
            inner[parent] = True
        rows, row_of = 0, {}
        for node in order:
            parent = row_of.get(self.parent[node], -1)
            for depth in range(self.above[node] + 1 if node else 0, self.depth[node] + 1):
                end = depth == self.depth[node]
                yield (
                    rows, parent, depth, self.opening[node].at(depth), self.opening[node].chars[depth],
                    members[node], smallest[node], inner[node] or not end, self.ends[node] if end else [],
                )
                parent, rows = rows, rows + 1
            row_of[node] = parent


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Opening]]:
    """Conversations from rows (conversation, digest, chars) in order; rows without a digest add no turn."""
    current, digests, chars = None, [_ROOT], [0]
    for batch in batches:
        for conversation, digest, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conversation != current:
                if current is not None:
                    yield current, Opening(b"".join(digests), chars)
                current, digests, chars = conversation, [_ROOT], [0]
            if digest is not None:
                digests.append(blake2b(digests[-1] + digest, digest_size=_DIGEST).digest())
                chars.append(length)
    if current is not None:
        yield current, Opening(b"".join(digests), chars)


def _subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """What the nodes that this batch answers for add to each of its nodes: children, leaves and saved characters."""
    rows = rows.sort_values("node", ignore_index=True)
    parent = rows["parent"].to_numpy()
    owned = (rows["smallest"] == rows["conversation"]).to_numpy().astype(np.int64)
    leaves = (owned * ~rows["inner"].to_numpy()).tolist()
    saved = (owned * (rows["n_convs"] - 1) * rows["chars"]).tolist()
    children = np.bincount(parent[1:], owned[1:], len(rows)).astype(np.int64)
    for node, above in zip(range(len(rows) - 1, 0, -1), parent[:0:-1].tolist(), strict=True):
        leaves[above] += leaves[node]
        saved[above] += saved[node]
    above = rows["conversation"].reindex(parent).reset_index(drop=True)
    found = rows[["digest", "conversation", "depth"]]
    return found.assign(above=above, n_convs=rows["n_convs"], children=children, leaves=leaves, saved=saved)


def prefix_trie(
    turns: DataFrame,
    conversation_col: str,
    order_col: str,
    role_col: str,
    text_col: str,
    conversations: DataFrame | None = None,
    batch_turns: int = BATCH_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and where each conversation ends.

    nodes: (node, conversation, depth, parent_conversation, n_convs,
    n_children, n_leaves, saved_chars). `conversation` is the smallest that
    begins with the node's turns, which with the depth names the node; the
    root (depth 0) has no parent. `n_leaves` counts nodes without children in
    its subtree, itself included, and `saved_chars` the characters not stored
    again there: each node's last text times its conversations but one.
    ends: (node, conversation).

    Turns go by `order_col`, null first; equal ones by a digest of role and
    text, so the result does not depend on row order. A null role or text
    counts as empty and a repeated row as a turn of its own. Rows of
    `conversations` (one column) without turns end at the root. Null
    conversation ids take no part; other columns are ignored; without any
    conversation there are no nodes.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(order_col).alias("order"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, _DIGEST).alias("digest"), F.char_length(text).cast("long").alias("chars"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.toDF("conversation"), allowMissingColumns=True)
    rows = rows.filter("conversation is not null").repartition("conversation")
    id_type = rows.schema["conversation"].dataType.simpleString()
    ordered = rows.sortWithinPartitions("conversation", F.asc_nulls_first("order"), "digest").drop("order")
    schema = (
        f"trie long, node long, parent long, depth long, digest binary, chars long, n_convs long, smallest {id_type}, "
        f"inner boolean, ends array<{id_type}>"
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, trie = TaskContext.get().partitionId() << 32, CompactTrie()
        for conversation, opening in _openings(batches):
            trie.insert(opening, conversation)
            if trie.size >= batch_turns:
                yield table(number, trie)
                number, trie = number + 1, CompactTrie()
        if trie.size:
            yield table(number, trie)

    def table(number: int, trie: CompactTrie) -> pa.RecordBatch:
        columns = [pa.array(column) for column in zip(*trie.expand(), strict=True)]
        names = ["trie", "node", "parent", "depth", "digest", "chars", "n_convs", "smallest", "inner", "ends"]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), number)), *columns], names)

    built = stored(ordered.mapInArrow(build, schema), "tries")
    merged = built.groupBy("digest").agg(
        F.sum("n_convs").alias("n_convs"), F.min("smallest").alias("conversation"), F.max("inner").alias("inner")
    )
    placed = built.select("trie", "node", "parent", "depth", "digest", "chars", "smallest").join(merged, "digest")
    sums = placed.groupBy("trie").applyInPandas(
        _subtree_sums,
        f"digest binary, conversation {id_type}, depth long, above {id_type}, n_convs long, children long, leaves long, saved long",
    )
    nodes = sums.groupBy(F.col("digest").alias("node")).agg(
        *(F.max(name).alias(alias) for name, alias in
          (("conversation", "conversation"), ("depth", "depth"), ("above", "parent_conversation"), ("n_convs", "n_convs"))),
        *(F.sum(name).alias(alias) for name, alias in (("children", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_chars"))),
    )
    return nodes, built.select(F.col("digest").alias("node"), F.explode("ends").alias("conversation"))
