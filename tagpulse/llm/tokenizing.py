"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once.

Byte-pair tokenizers of this kind never merge across the start of a white-space
run, nor across a letter and a sign after it. So a text whose words are parted by
single spaces or line feeds has the ids of its words in a row. Other texts, and
those that hold one of the tokenizer's added tokens, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 750_000
TEXT_BYTES = 4 << 20

_SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts with white space beside a space or line feed, or with the character that parts words below.
_UNEVEN = rf"[{_SPACE}][ \n]|[ \n][{_SPACE}]|\x00"
#: A letter before a sign; not an apostrophe, because tokenizers keep endings such as 's together.
_BEFORE_SIGN = r"([A-Za-z])([!-&(-/:-@\[-`{-~])"


def tokenizer_path(file_name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def slices(batch: pa.RecordBatch, text_bytes: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``text_bytes`` of ``text`` each, or one row where a text is longer."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype="i8") // text_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


class WordTokenizer:
    """Encodes columns of texts, without adding special tokens."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Some tokenizers look for added tokens after a change of case.
        self.whole = "|".join([_UNEVEN, *(f"(?i:{token})" for token in added)])
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words
        alone, after_blank = self._ids(["a", " a"])
        self.ignores_blanks = alone == after_blank

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id``, and the place where each text ends.

        A null text has no ids but the last.
        """
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, self.whole)
        words = self._words(texts.filter(pc.invert(uneven)))
        distinct = words.flatten().dictionary_encode()
        whole = texts.filter(uneven).to_pylist()
        coded = self._known(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()) + self._ids(whole)

        # Which of the coded strings stand in each text: its words, or the text itself.
        is_whole = uneven.to_numpy(zero_copy_only=False)
        n_words = np.ones(len(texts), "i8")
        n_words[~is_whole] = words.value_lengths().to_numpy()
        in_whole = np.repeat(is_whole, n_words)
        which = np.empty(len(in_whole), "i8")
        which[~in_whole] = distinct.indices.to_numpy()
        which[in_whole] = np.arange(len(coded) - len(whole), len(coded))

        sizes = np.fromiter(map(len, coded), "i8", len(coded)) // 4
        starts = np.cumsum(sizes) - sizes
        n_ids = sizes[which]
        ends = np.cumsum(n_ids)
        ids = np.frombuffer(b"".join(coded), "<u4")[
            np.arange(n_ids.sum()) + np.repeat(starts[which] - ends + n_ids, n_ids)
        ]
        text_ends = ends[np.cumsum(n_words) - 1]
        return np.insert(ids, text_ends, end_id), text_ends + np.arange(1, len(texts) + 1)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Parts of the texts that can be encoded apart, with the white space before them if it counts."""
        texts = pc.replace_substring_regex(texts, _BEFORE_SIGN, "\\1\0\\2")
        for blank in " \n":
            texts = pc.replace_substring(texts, blank, "\0" if self.ignores_blanks else f"\0{blank}")
        return pc.split_pattern(texts, "\0")

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of each word, of which only new ones are encoded."""
        if len(self.known) > self.cached_words:
            self.known = {}
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self._ids(new), strict=True))
        return list(map(self.known.__getitem__, words))

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in coded]


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str, cached_words: int = CACHED_WORDS) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker, with the cache size of its first use."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path, cached_words)
    return _loaded[path]
