"""Encoding text with a tokenizer file, one distinct word at a time.

Tokenizers that drop white space encode the words of a text one by one, so
a word seen before need not be encoded again. Other tokenizers encode the
whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4
# Words kept per Python worker, unless told otherwise; the memory for them stays below about 350 MB.
KEPT_WORDS = 1_500_000
# Texts are split into words in runs of about this many characters, as words take ten times the memory of text.
_RUN_CHARS = 1 << 20
_MARKS = b".,;:!?"


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = not self._plain([" \t\n\r\x0b\x0c"])[0]
        self._marks_apart = self._separates_marks()
        self._known: dict[bytes, bytes] = {}
        self._kept_words = kept_words

    def _plain(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _separates_marks(self) -> bool:
        """Whether a mark after a letter or digit is always encoded apart from it."""
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = [chr(mark) for mark in _MARKS]
        return not set(special) & set(marks) and all(
            self._plain([stem + mark])[0] == b"".join(self._plain([stem, mark])) for stem in ("a", "the", "7") for mark in marks
        )

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; one that ends in a mark is put together from its stem and the mark."""
        known = self._known
        marked = [w for w in words if self._marks_apart and w[-1] in _MARKS and w[-2:-1].isalnum()]
        new = words.difference(marked).union((w[:-1] for w in marked), (w[-1:] for w in marked))
        new = list(new.difference(known))
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            known.update(zip(part, self._plain([word.decode() for word in part]), strict=True))
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in marked)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; None counts as empty."""
        found: list[bytes] = []
        run: list[str] = []
        size = 0
        for text in texts:
            run.append(text or "")
            size += len(run[-1])
            if size >= _RUN_CHARS:
                found += self._encode_run(run)
                run, size = [], 0
        return found + self._encode_run(run)

    def _encode_run(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return self._plain(texts)
        split = [text.encode("utf-8", "replace").split() for text in texts]
        known = self._known
        if len(known) > self._kept_words:
            known.clear()
        self._learn(set().union(*split).difference(known))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def text_encoder(path: str, kept_words: int = KEPT_WORDS) -> TextEncoder:
    """The encoder of this Python process; its known words serve all tasks that run here."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, kept_words)
