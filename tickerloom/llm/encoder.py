"""Batch text encoding with the ``tokenizers`` library, either on full texts or word by word with caching."""

import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickerloom.llm.words import Words, counts_to_offsets, ranges

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_SLOT_BITS = 22
_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
)

# Latin, Greek and Cyrillic letters. None of them combines with its neighbours under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class Encoder:
    """Batch text encoder. Both encode methods return the concatenated token ids and the token count per text.

    Each word's token ids are cached under its 64-bit hash. The cache holds about ``remembered_ids`` token ids and is
    cleared once it exceeds that limit.
    """

    def __init__(self, definition: str, remembered_ids: int = 2**23):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._ids = np.empty(remembered_ids, TOKEN_ID_DTYPE)
        self._used = 0
        self._limit = remembered_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each full text directly with the tokenizer."""
        return _flatten_ids(self._encode(texts.to_pylist()))

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word using the cache.

        Equivalent to ``encode`` if the tokenizer drops whitespace and splits trailing punctuation from letters.
        """
        if self._used > self._limit:
            self._slots.fill(0)
            self._used = 0
        words = Words.before_marks(texts)
        hashes = words.hashes()
        slot_indices = (hashes >> 64 - _CACHE_SLOT_BITS).view(np.int64)
        entries = self._slots.take(slot_indices)
        if len(misses := np.flatnonzero(entries["hash"] != hashes)):
            _, unique_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new_entries = self._remember(
                words.contents(misses[unique_indices]), hashes[misses[unique_indices]]
            )
            self._slots[slot_indices[misses[unique_indices]]], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        ids = self._ids.take(ranges(entries["start"], entries["count"]))
        return ids, np.diff(counts_to_offsets(entries["count"])[words.offsets])

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.zeros(2**_CACHE_SLOT_BITS, _CACHE_SLOT_DTYPE)

    @cached_property
    def _spelling(self) -> dict[str, str]:
        """Model input for each letter that normalises the same way at any position and never splits a word."""
        if any(
            token.content.strip().isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return {}
        char_map = {letter: "".join(self._pieces(letter)) for letter in _LETTERS}

        def is_context_independent(letter: str) -> bool:
            word = f"{letter}a{letter}{letter}A{letter}"
            return self._pieces(word) == ["".join(map(char_map.get, word))]

        return {
            letter: normalized
            for letter, normalized in char_map.items()
            if normalized and is_context_independent(letter)
        }

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _remember(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        ids, counts = _flatten_ids(
            self._encode_words([word.decode() for word in words])
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return np.rec.fromarrays(
            [hashes, start + counts_to_offsets(counts)[:-1], counts], _CACHE_SLOT_DTYPE
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing alphabetic ones directly to the model. The full pipeline costs three times as much."""
        letters = set(self._spelling)
        translation_table = str.maketrans(self._spelling)
        tokenize = self.tokenizer.model.tokenize
        fast_path_mask = list(map(letters.issuperset, words))
        fallback_ids = iter(
            self._encode(
                [
                    word
                    for word, use_fast_path in zip(words, fast_path_mask)
                    if not use_fast_path
                ]
            )
        )
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if use_fast_path
                else next(fallback_ids)
            )
            for word, use_fast_path in zip(words, fast_path_mask)
        ]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.array(
        list(map(len, ids))
    )
