"""Packing into windows, against one-by-one best fit and the tokenizer itself, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from limitwise.llm.byte_tokens import ByteTextEncoder, byte_tokenizer
from limitwise.llm.windows import RoomTree, _places, pack_windows, plan_windows


def encoded(texts):
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_encoder_equals_the_library_on_odd_strings():
    rng = random.Random(5)
    parts = [*"ab Z09 \n\t .,;:!?'’sé　\x85\x1c\xa0-_<>中²́\U0001f600\r", "'ll", " the", "<|endoftext|>", "\n\n", "don't"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(4000)] + [None]
    for kept in (1_000_000, 10):
        got = ByteTextEncoder(byte_tokenizer(), kept).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == encoded(texts)


def test_room_tree_finds_the_least_room():
    rng, tree, rooms = random.Random(2), RoomTree(50), set()
    for _ in range(500):
        room = rng.randrange(51)
        rooms ^= {room}
        tree.mark(room, room in rooms)
        size = rng.randrange(51)
        assert tree.tightest(size) == min((r for r in rooms if r >= size), default=None)


def best_fit_rooms(lengths, window):
    """Room left in every window when pieces are placed one by one, longest first, where they fit tightest."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(window - length)
    return sorted(rooms)


@pytest.mark.parametrize("window", [1, 16, 100])
def test_plan_equals_best_fit_decreasing(window):
    rng = random.Random(window)
    for _ in range(60):
        lengths = [min(window, 1 + int(rng.expovariate(3 / window))) for _ in range(rng.randrange(120))]
        counts = Counter(lengths)
        plan, spare = plan_windows(counts, window)
        length, rank = np.array([(n, i) for n, count in counts.items() for i in range(count)], np.int64).reshape(-1, 2).T
        held = defaultdict(list)
        for n, *place in zip(length.tolist(), *(x.tolist() for x in _places(length, rank, plan, spare, window)), strict=True):
            held[place[0]].append((place[1], n, place[2]))
        for pieces in held.values():
            pieces.sort()
            ends = np.cumsum([n for _, n, _ in pieces]).tolist()
            assert [at for at, _, _ in pieces] == [0, *ends[:-1]]
            assert {padded for _, _, padded in pieces} == {ends[-1] if ends[-1].bit_count() == 1 else window}
        assert sorted(window - sum(n for _, n, _ in pieces) for pieces in held.values()) == best_fit_rooms(lengths, window)


def test_every_id_lies_in_one_window(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(150)]
    texts += ["", None, " ", texts[0], texts[0], "x" * 5000, "<|endoftext|>"]
    rows = [(i if i else None, text, "extra", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string, part int").repartition(5)
    got = pack_windows(docs, byte_tokenizer(), 1, window=64).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in got:
        pieces[row.id].append(row)
        windows[row.sequence_id].append(row)
    for i, ids in enumerate(encoded(texts)):
        ids.append(1)
        at = 0
        for row in sorted(pieces.pop(i or None), key=lambda r: r.start):
            part = np.array(ids[at : at + row.length], "<u4").tobytes()
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), crc32(part))
            at += row.length
        assert at == len(ids)
    assert not pieces
    assert sorted(windows) == list(range(len(windows)))
    for held in windows.values():
        ends = np.cumsum([r.length for r in sorted(held, key=lambda r: r.offset)]).tolist()
        assert [r.offset for r in sorted(held, key=lambda r: r.offset)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(map(len, encoded(texts))) + len(texts) > 64 * (len(windows) - 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_windows(docs, byte_tokenizer(), 1).collect() == []
