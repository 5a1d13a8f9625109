"""Encoding, token files, packing, quality rules and ranking on small texts made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from limitwise.llm import packing, quality_ranking, quality_rules, token_files
from limitwise.llm.encoding import encode_documents, join_encodings
from limitwise.llm.tokens import default_tokenizer, text_encoder

SCHEMA = "doc_id long, text string, lang string, id string, tokens string, score string, piece string"
PARTS = ["a", "aa", "the ", "é", "é", "!", "'s", "'", " ", "\n", "\x1f", "1", "<|endoftext|>", "ß", "日本", "🙂", "..", ",", "Ing", "tion"]


def table(spark, rows):
    """Rows of (doc_id, text, lang) beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


def made_up_text(rng, n):
    return "".join(rng.choices(PARTS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, rng.randint(1, 300)), "en") for i in range(40)]
    rows += [(40, None, None), (41, "", "en"), (42, " \n ", None), (43, "a" * 5001, "xx"), (44, "tion " * 3000, "en"), rows[3], rows[3]]
    return table(spark, rows), rows


def test_joined_halves_equal_the_whole():
    encoder, rng = text_encoder(default_tokenizer()), random.Random(1)
    for turn in range(300):
        text = "a" * rng.randint(0, 400) * (turn % 3 == 0) + made_up_text(rng, rng.randint(2, 300))
        cut = rng.randint(1, len(text) - 1)
        left, right = text[:cut], text[cut:]
        joined = join_encodings(encoder, left, encoder.encode([left])[0], right, encoder.encode([right])[0])
        assert np.frombuffer(joined, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("piece_chars", [1 << 15, 100])
def test_documents_encode_as_the_tokenizer_does(odd_docs, piece_chars):
    docs, rows = odd_docs
    tokenizer = text_encoder(default_tokenizer()).tokenizer
    got = sorted((r["id"], bytes(r["ids"]), r["decoded"]) for r in encode_documents(docs, default_tokenizer(), piece_chars=piece_chars).collect())
    ids = [(i, tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    assert got == sorted((i, np.array(t, "<u4").tobytes(), tokenizer.decode(t, skip_special_tokens=False)) for i, t in ids)


def test_tokenizer_that_keeps_spaces():
    encoder = text_encoder(default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k"))
    texts = ["two  words, and\n more", None, "", "word"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**32])
def test_token_blocks_round_trip(top):
    rng = np.random.default_rng(top % 97)
    ids = rng.integers(0, top, token_files.BLOCK * 5).astype(np.uint32)
    ids[rng.integers(0, len(ids), 40)] = 2**32 - 1  # outliers
    assert (token_files.decode_blocks(token_files.encode_blocks(ids)) == ids).all()


def test_token_files_hold_every_document_in_order(odd_docs):
    docs, rows = odd_docs
    manifest = token_files.write_token_files(docs, default_tokenizer(), end_id=2)
    tokenizer = text_encoder(default_tokenizer()).tokenizer
    start, want = 0, []
    for i, text, _ in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(manifest).collect())) == sorted(want)


def test_packed_pieces_fill_sequences_without_overlap(odd_docs):
    docs, rows = odd_docs
    lengths = (64, 128, 512)
    got = packing.pack_documents(docs, default_tokenizer(), lengths=lengths, group_pieces=20).toPandas()
    tokenizer = text_encoder(default_tokenizer()).tokenizer
    total = sum(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text, _ in rows)
    assert got["n_tokens"].sum() == total and set(got["id"]) == {i for i, _, _ in rows}
    for _, sequence in got.sort_values("position").groupby("sequence"):
        ends = sequence["position"] + sequence["n_tokens"]
        assert sequence["position"].tolist() == [0, *ends[:-1]]
        assert sequence["sequence_length"].nunique() == 1
        assert sequence["sequence_length"].iloc[0] == min(length for length in lengths if length >= ends.max())


def test_packing_prefers_the_fullest_sequence():
    sequence, position, length = packing.pack(np.array([400, 300, 212, 112]), (512,))
    assert sequence.tolist() == [0, 1, 1, 0] and position.tolist() == [0, 0, 300, 400] and set(length) == {512}


def counted(text):
    """The counts of a text by plain loops."""
    words = (text or "").encode().split()
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {at for i, run in enumerate(runs) if runs.count(run) > 1 for at in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (
        len(words), sum(len(word.decode()) for word in words), sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)), len(covered),
    )


def test_rule_counts_equal_plain_loops(spark, odd_docs):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["a", "b#", "c\n", "d|"], k=rng.randint(0, 90))), "en") for i in range(60)]
    rows += [(100 + i, text, lang) for i, text, lang in odd_docs[1]]
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality_rules.judge_documents(table(spark, rows)).select(*columns, "base_failed", "kept").collect()
    assert sorted(row[:6] for row in got) == sorted((i, *counted(text)) for i, text, _ in rows)
    for row in got:
        assert row["base_failed"] == (row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])


def test_texts_unlike_their_language_are_dropped(spark):
    rng = random.Random(2)
    common = quality_rules.COMMON_WORDS["en"]
    prose = [(i, " ".join(rng.choice(common) if rng.random() < 0.5 else made_word(rng) for _ in range(200)), "en") for i in range(30)]
    odd = [(99, " ".join(made_word(rng).upper() + "***" for _ in range(200)), "en")]
    kept = {row["id"]: row["kept"] for row in quality_rules.judge_documents(table(spark, prose + odd)).collect()}
    assert kept == {i: True for i in range(30)} | {99: False}


def made_word(rng):
    return "".join(rng.choices("aeinorst", k=rng.randint(3, 9)))


def test_ranking_separates_held_out_documents(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(made_word(rng) + ("" if i % 4 else "|#") for _ in range(rng.randint(5, 90))), "en") for i in range(400)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(5, 1), (7, None)], "doc_id long, quality int")
    ranking = quality_ranking.learn_ranking(docs, labels)
    scored = quality_ranking.rank_documents(table(spark, rows[200:] + [(900, None, None), (901, "", None)]), ranking).collect()
    scores = {row["id"]: row["score"] for row in scored}
    right = sum((scores[i] >= quality_ranking.THRESHOLD) == (i % 4 > 0) for i in range(200, 400))
    assert right >= 190
    assert scores[900] == scores[901] and all(0 <= score <= 1 for score in scores.values())


def test_empty_tables(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert encode_documents(docs, default_tokenizer()).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(docs, default_tokenizer(), 2)).count() == 0
    assert packing.pack_documents(docs, default_tokenizer()).count() == 0
    assert quality_rules.judge_documents(docs).count() == 0
    assert quality_ranking.rank_documents(docs, quality_ranking.learn_ranking(docs, labels)).count() == 0
