"""Token ids of whole texts from a byte-level BPE file, one distinct word at a time.

Such tokenizers first cut a text at white space (a single space goes to the
word after it) and encode each part alone, so a part seen before need not be
encoded again. New parts are merged by tiktoken with the file's vocabulary,
which gives the ids of the tokenizers library in a quarter of its time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken

# White space as Unicode defines it; Python's own \s also takes four control characters.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PARTS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# How byte-level BPE cuts text: endings after an apostrophe, letters, digits, other marks, white space.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MARKS = frozenset(".,;:!?")
# Letters and digits below this are the same in every Unicode version.
_LATIN_END = "ɐ"
# Words kept per Python worker (about 250 bytes each), and how many are encoded in one call.
KEPT_WORDS = 1_000_000
_CALL_WORDS = 10_000
# Texts are encoded in runs of about this many characters, so that new words come in large calls.
_RUN_CHARS = 1 << 20
_KEPT_BLANK = 9


def byte_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write visible Latin-1 characters as themselves and the other bytes, in order, from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(0x100) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


def _vocabulary(path: str) -> tuple[tiktoken.Encoding, dict[str, bytes]]:
    """The encoding of a tokenizers file, and its added tokens with their ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, byte_of = content["model"], _byte_of_letter()
    merged = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids must follow the order of the merges")
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["vocab"].items()}
    added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in content["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={}), added


def _is_word(part: str) -> bool:
    """Whether a part begins, after one space at most, and ends with something else than white space."""
    core = part[1:] if part[:1] == " " else part
    return bool(core) and not core[0].isspace() and not core[-1].isspace()


class ByteTextEncoder:
    """Token ids as little-endian unsigned 32-bit integers, without added special tokens."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self._encoding, self._added = _vocabulary(path)
        self._around_added = re.compile("(" + "|".join(map(re.escape, self._added)) + ")")
        # Words by their text, and stretches of white space by theirs.
        self._known: dict[str, bytes] = {}
        self._blanks = {"\n": self._alone("\n")}
        self._kept_words = kept_words
        # A line feed before a word is a part of its own, and so tells apart words that are encoded in one call.
        (self._line_feed,) = np.frombuffer(self._blanks["\n"], "<u4")

    def _alone(self, part: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(part), "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words; a mark that ends one is encoded apart, as the tokenizer does after a letter or digit."""
        known = self._known
        marked = [w for w in words if w[-1] in _MARKS and len(w) > 1 and w[-2].isalnum() and w[-2] < _LATIN_END]
        new = words.difference(marked).union((w[:-1] for w in marked), (w[-1] for w in marked))
        new = list(new.difference(known))
        for start in range(0, len(new), _CALL_WORDS):
            part = new[start : start + _CALL_WORDS]
            ids = np.array(self._encoding.encode_ordinary("\n".join(part) + "\n"), "<u4")
            ends = (np.flatnonzero(ids == self._line_feed) * ids.itemsize).tolist()
            whole = ids.tobytes()
            known.update((word, whole[a:b]) for word, a, b in zip(part, [0, *(end + ids.itemsize for end in ends)], ends))
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text; None counts as empty."""
        run: list[str] = []
        size = 0
        for text in texts:
            run.append(text or "")
            size += len(run[-1])
            if size >= _RUN_CHARS:
                yield from self._encode_run(run)
                run, size = [], 0
        yield from self._encode_run(run)

    def _encode_run(self, texts: list[str]) -> Iterator[bytes]:
        """Texts whose words stand one space or line feed apart are cut there; others go to `_encode_spaced`."""
        if len(self._known) > self._kept_words:
            self._known.clear()
        if not self._known:
            self._known["\n"] = self._blanks["\n"]
        look_up = self._known.get
        cut, new = [], set()
        for text in texts:
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
            found = list(map(look_up, parts))
            gaps = [i for i, ids in enumerate(found) if ids is None]
            new.update(map(parts.__getitem__, gaps))
            cut.append((parts, found, gaps))
        self._learn(set(filter(_is_word, new)))
        for text, (parts, found, gaps) in zip(texts, cut, strict=True):
            for i in gaps:
                found[i] = look_up(parts[i])
            if None in found or "\0" in text or any(content in text for content in self._added):
                yield self._encode_spaced(text)
            else:
                yield b"".join(found)

    def _encode_spaced(self, text: str) -> bytes:
        """Ids of a text with any white space; text around an added token counts as texts of their own."""
        pieces = self._around_added.split(text) if self._added else [text]
        return b"".join(self._added.get(piece) or self._encode_piece(piece) for piece in pieces)

    def _encode_piece(self, text: str) -> bytes:
        parts = _PARTS.findall(text)
        new = set(parts).difference(self._known, self._blanks)
        words = set(filter(_is_word, new))
        self._learn(words)
        # White space; long stretches are rare and not kept.
        blanks = {part: self._alone(part) for part in new.difference(words)}
        self._blanks.update((part, ids) for part, ids in blanks.items() if len(part) < _KEPT_BLANK)
        return b"".join(self._known.get(part) or self._blanks.get(part) or blanks[part] for part in parts)


@lru_cache(maxsize=1)
def byte_text_encoder(path: str) -> ByteTextEncoder:
    """The encoder of this Python process; its known words serve all tasks that run here."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteTextEncoder(path)
