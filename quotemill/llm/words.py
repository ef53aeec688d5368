"""Word tokenization for batches of UTF-8 texts, and 64-bit fingerprints of word n-grams."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import sizes_to_offsets, concat_ranges, mix64

SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_ASCII_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


# Tokenization modes: translation tables that map separators to spaces. Only ASCII is affected.
CASE_SENSITIVE = _build_translation_table(_WHITE_SPACE, lower=False)
LOWER_CASE = _build_translation_table(_WHITE_SPACE, lower=True)
ALPHANUMERIC = _build_translation_table(_ASCII_NOT_ALPHANUMERIC, lower=True)


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words."""

    def __init__(self, texts: Sequence[bytes | None], translation_table: bytes):
        texts = [text or b"" for text in texts]
        # Trailing padding makes it safe to read eight bytes from the start of any word.
        self.folded = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` normalized words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self.folded[self.starts[start] : self.ends[start + count - 1]].split()
        )

    def spelled(self) -> pa.Array:
        """Return all normalized words as an Arrow binary array."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.folded)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.folded)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).cast(
            pa.binary()
        )

    def byte_spans(
        self, text_idx: int, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to byte spans, both relative to the text at ``text_idx``."""
        first_word = self.offsets[text_idx]
        base = self.text_starts[text_idx]
        return (
            self.starts[first_word + starts] - base,
            self.ends[first_word + ends - 1] - base,
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of ``length`` words, and the count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word in full, processing it in 8-byte chunks."""
        chunks = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        salt = mix64(np.array([seed + 1], np.uint64)) | np.uint64(1)
        sizes = self.ends - self.starts
        sums = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + salt
        )

        long_words = np.flatnonzero(sizes > 8)
        n_tail = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail)
        step = concat_ranges(np.ones_like(n_tail), n_tail)
        tail_chunks = chunks[self.starts[word_idx] + 8 * step]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - 8 * step, 8)]
        tail_chunks += salt * (step + 1).view(np.uint64)
        sums[long_words] += np.add.reduceat(
            mix64(tail_chunks), sizes_to_offsets(n_tail)[:-1]
        )
        return mix64(sums + sizes.view(np.uint64))


class Fingerprints:
    """Computes the polynomial rolling hash of any word span in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        hashes *= np.full(len(hashes), _HASH_MULTIPLIER, np.uint64).cumprod()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes, out=self._sums[1:])
        self._undo = np.full(
            len(hashes), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]
        )
