"""Encode text with a `tokenizers` definition, caching the token ids of repeated words."""

import json
import os
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotemill.llm.arrays import sizes_to_offsets

# Each cache entry uses about 150 bytes of memory.
MAX_CACHE_ENTRIES = 1_300_000
MAX_CACHE_KEY_LENGTH = 64

_OTHER, _LETTER, _SIGN, _SPACE, _BREAK = range(5)


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE if byte == b" " else _BREAK
    return _LETTER if byte.isalpha() else _SIGN if b"!" <= byte <= b"~" else _OTHER


_BYTE_CLASSES = bytes(_classify_byte(bytes([code])) for code in range(256))


class Encoder:
    """Caching encoder that matches the tokenizer's ids exactly, without adding special tokens.

    A byte-level tokenizer splits text on a fixed pattern before applying merges. Splitting at
    boundaries where that pattern always splits therefore leaves the ids unchanged, so the segments,
    mostly single words, are encoded once and cached. Other tokenizers receive each text unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._can_cut = (
            config["normalizer"] is None
            and not config["model"].get("dropout")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = [text or b"" for text in texts]
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        split_offsets = self._cuts(data, texts, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()
        encoded = pa.array(
            self._ids_of(segments.dictionary.to_numpy(False)), pa.large_binary()
        )
        _, offsets, ids = encoded.take(segments.indices).buffers()
        offsets = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(split_offsets, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(ids, np.uint32, offsets[-1]), offsets

    def _cuts(
        self, data: bytes, texts: list[bytes], text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            byte_classes = np.frombuffer(
                (b"\0" + data + b"\0\0").translate(_BYTE_CLASSES), np.uint8
            )
            prev_class = byte_classes[:-2]
            curr_class = byte_classes[1:-1]
            next_class = byte_classes[2:]
            is_boundary |= (prev_class == _LETTER) & (curr_class > _LETTER)
            is_boundary |= (prev_class == _SIGN) & (curr_class > _SIGN)
            is_boundary |= (curr_class == _SPACE) & (next_class == _LETTER)
            for text, start in zip(texts, text_offsets.tolist()):
                if any(token in text for token in self._added):
                    is_boundary[start : start + len(text)] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: np.ndarray) -> list[bytes]:
        encoded = list(map(self._remembered.get, segments))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if len(self._remembered) + len(cache_misses) > MAX_CACHE_ENTRIES:
            self._remembered.clear()
        texts = [segment.decode(errors="replace") for segment in segments[cache_misses]]
        results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for idx, segment, result in zip(cache_misses, segments[cache_misses], results):
            encoded[idx] = array("I", result.ids).tobytes()
            if len(segment) <= MAX_CACHE_KEY_LENGTH:
                self._remembered[segment] = encoded[idx]
        return encoded
