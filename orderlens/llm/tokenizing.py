"""Encode texts as token ids using a `tokenizers` vocabulary file.

A tokenizer that discards whitespace encodes each word independently of its neighbours. For such tokenizers, a
worker encodes each distinct word once and caches the result, which produces the same ids several times faster.
All other tokenizers encode the full texts.
"""

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlens.llm.workers import slices_by_size, to_text_buffer

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Larger batches have more repeated words, but encoding a batch takes about ten times its size in memory.
ENCODING_BATCH_BYTES = 2**22

# Capacity of each worker's word cache. There is no eviction: once it is full, uncached words are re-encoded.
MAX_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 40

# A tokenizer call needs on the order of a hundred times its input size in memory.
_BYTES_PER_CALL = 2**15

# Tokenizer settings under which no token spans a space or a letter-to-punctuation boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _supports_wordwise_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
        == [_WORDWISE_SPLIT]
        and not any(
            token["single_word"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts before each space or newline, and between a letter and a full stop or comma.

    Return the words and the word offset of each text, ending with the total word count.
    """
    data, offsets = to_text_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.append(
        (byte_values == ord(" ")) | (byte_values == ord("\n")), True
    )
    punct_idx = np.flatnonzero((byte_values == ord(".")) | (byte_values == ord(",")))
    is_boundary[punct_idx] = (byte_values[punct_idx - 1] >= ord("a")) & (
        byte_values[punct_idx - 1] <= ord("z")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class _Encoder:
    """A per-worker tokenizer with a cache of token ids by word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _supports_wordwise_encoding(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self._wordwise:
            words, text_bounds = _split_into_words(texts)
            dict_encoded = pc.dictionary_encode(words)
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids = pa.array((encoding.ids for encoding in encodings), self._ids.type)
            text_bounds = slice(None)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_bounds]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding any cache misses. The words must be distinct."""
        # Build the hash table from the batch and probe it with the cached words, which keeps the table small.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_words)) + len(self._words)

        chunks = (
            new_words[span]
            for span in slices_by_size(pc.binary_length(new_words), _BYTES_PER_CALL)
        )
        all_ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        if len(self._words) < MAX_REMEMBERED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._ids = pa.concat_arrays(
                [self._ids, all_ids[len(self._words) :].filter(is_cacheable)]
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
        return all_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.int32())
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so that executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local tokenizer file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text("utf-8")
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids, with `end_id` after each text, and the text offsets."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
