"""Text tokenization with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import re
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lintel.llm.batches import lengths_to_offsets, find_run_starts
from lintel.llm.words import string_column, to_utf8_buffers

CACHE_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 130
_BYTES_PER_CALL = 4096

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# First bytes of characters that cannot be whitespace: ASCII letters and digits, and the
# UTF-8 lead bytes other than those of the Unicode spaces.
_STARTS_WORD = np.array(
    [
        chr(byte).isalnum() if byte < 0x80 else byte not in (0xC2, 0xE1, 0xE2, 0xE3)
        for byte in range(256)
    ]
)


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer always starts a new token at a space that precedes a word, and after a run of
    letters. Texts are split into chunks at these boundaries, and a bounded cache stores each chunk's ids. Any
    other kind of tokenizer receives each text as a single chunk.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _supports_word_caching(config)
        self._cache: dict[str, bytes] = {}
        self._cache_bytes = 0

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Never split inside a special token.
        self._ends_letters = ~_IS_LETTER & (np.arange(256) < 0x80)
        self._ends_letters[
            list("".join(token["content"] for token in config["added_tokens"]).encode())
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a text column without nulls into a flat array of 32-bit token ids and per-text offsets."""
        data, text_bounds = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._by_word:
            candidates = np.flatnonzero(self._ends_letters[data[1:-1]]) + 1
            is_boundary[
                candidates[
                    _IS_LETTER[data[candidates - 1]] | _is_word_start(data, candidates)
                ]
            ] = True
        splits = np.flatnonzero(is_boundary)

        chunks = string_column(data, splits).dictionary_encode()
        encoded = pa.array(self._look_up(chunks.dictionary), pa.large_binary()).take(
            chunks.indices
        )
        _, offsets, ids = encoded.buffers()
        chunk_bounds = np.frombuffer(offsets, np.int64, len(splits)) // 4
        return (
            np.frombuffer(ids or b"", np.uint32, chunk_bounds[-1]),
            chunk_bounds[np.searchsorted(splits, text_bounds)],
        )

    def _look_up(self, unique_chunks: pa.Array) -> list[bytes]:
        while self._cache_bytes > CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._cache = dict(islice(self._cache.items(), len(self._cache) // 2))
            self._cache_bytes = _estimate_cache_bytes(self._cache)
        chunks = unique_chunks.to_numpy(zero_copy_only=False)
        encoded = list(map(self._cache.get, chunks))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        new_entries = dict(
            zip(
                chunks[misses],
                self._encode_chunks(unique_chunks.take(pa.array(misses, pa.int64()))),
            )
        )
        for index, ids in zip(misses, new_entries.values(), strict=True):
            encoded[index] = ids
        self._cache |= new_entries
        self._cache_bytes += _estimate_cache_bytes(new_entries)
        return encoded

    def _encode_chunks(self, chunks: pa.Array) -> list[bytes]:
        """Return each chunk's token ids. Chunks starting with a space and a word are batched with preceding ones."""
        data, bounds = to_utf8_buffers(chunks)
        can_merge = (
            _is_word_start(np.append(data, np.uint8(0)), bounds[:-1])
            & (np.diff(bounds) > 1)
            & self._by_word
        )
        batch_bounds = np.append(
            find_run_starts(np.cumsum(~can_merge), bounds[:-1] // _BYTES_PER_CALL),
            len(chunks),
        )
        results = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            ).tobytes()
            for text in string_column(data, bounds[batch_bounds]).to_pylist()
        ]
        if not can_merge.any():
            return results
        ids = b"".join(results)
        offsets = (
            4
            * np.searchsorted(
                lengths_to_offsets(self._token_bytes[np.frombuffer(ids, np.uint32)]),
                bounds,
            )
        ).tolist()
        return [ids[start:end] for start, end in zip(offsets, offsets[1:])]


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (data[positions] == ord(" ")) & _STARTS_WORD[data[positions + 1]]


def _estimate_cache_bytes(cache: dict[str, bytes]) -> int:
    return (
        _BYTES_PER_ENTRY * len(cache)
        + sum(map(len, cache))
        + sum(map(len, cache.values()))
    )


def _supports_word_caching(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose special tokens cannot be mistaken for words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            definition["model"].get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch("<[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )
