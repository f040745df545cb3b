"""Exact matching for phrases that are too short for similarity scores to be meaningful."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from tickerloom.llm.words import Vocabulary, mix64


class PhraseIndex:
    """An in-memory index of a bounded set of phrases. Each phrase is a row whose ``words`` field holds word hashes.

    Phrases not flagged in ``is_distinctive`` are likely to occur by chance, so they match only an entire text.
    """

    def __init__(self, phrases: Sequence[dict], is_distinctive: Sequence[bool]):
        indices_by_hash = defaultdict(list)
        self._longest = max((len(phrase["words"]) for phrase in phrases), default=0)
        for idx, phrase in enumerate(phrases):
            *_, phrase_hash = _rolling_hashes(
                np.array(phrase["words"], np.int64).view(np.uint64),
                len(phrase["words"]),
            )
            indices_by_hash[int(phrase_hash[0])].append(idx)
        self._keys = Vocabulary(np.array(list(indices_by_hash), np.uint64))
        self._phrases = [
            [phrases[idx] for idx in indices_by_hash[key]]
            for key in self._keys.hashes.tolist()
        ]
        self._telling = np.array(
            [
                is_distinctive[indices_by_hash[key][0]]
                for key in self._keys.hashes.tolist()
            ],
            bool,
        )

    def find(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, dict]]:
        """Yield (text index, word position, phrase) for the first match of each phrase in each text.

        ``offsets`` marks the text boundaries in ``word_hashes``.
        """
        for length, ngram_hashes in enumerate(
            _rolling_hashes(word_hashes, self._longest), 1
        ):
            starts, key_idx = self._keys.find(ngram_hashes)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            is_full_text = offsets[text_idx + 1] - offsets[text_idx] == length
            is_valid = (starts + length <= offsets[text_idx + 1]) & (
                self._telling[key_idx] | is_full_text
            )
            starts = starts[is_valid]
            key_idx = key_idx[is_valid]
            text_idx = text_idx[is_valid]
            for first_match in np.unique(
                text_idx * len(self._keys) + key_idx, return_index=True
            )[1]:
                for phrase in self._phrases[key_idx[first_match]]:
                    yield int(text_idx[first_match]), int(
                        starts[first_match] - offsets[text_idx[first_match]]
                    ), phrase


def _rolling_hashes(word_hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n from 1 to ``max_length``."""
    ngram_hashes = word_hashes
    for length in range(1, max_length + 1):
        yield ngram_hashes
        ngram_hashes = mix64(mix64(ngram_hashes[:-1]) + word_hashes[length:])
