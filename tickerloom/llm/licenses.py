"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, every match contains at
least one unchanged seed. A single Aho-Corasick pass finds the seeds of all notices, and the ``regex`` library's
bounded-error matching then verifies a small window around each.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tickerloom.llm.rowwise import scan_texts

# Common license notice phrases, mapped to their license labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "gnu general public license": "gpl",
    "under the gpl license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "under the mpl license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Short license identifiers must match exactly: one edit can turn them into another license or an ordinary word.
LICENSE_CODES = ("bsd", "by", "cc", "gpl", "isc", "mit", "mpl", "nc", "nd", "sa")

MATCH_TYPE = (
    "struct<label: string, notice: string, edits: int, score: double, word: bigint, start: bigint, end: bigint,"
    " found: string>"
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NUMBER_OR_NAME_PATTERN = re.compile(r"[0-9]+|[^0-9 ]+")
_NORMALIZATION_TABLE = bytes(
    bytes([byte]).lower()[0] if _WORD_PATTERN.match(chr(byte)) else 0x20
    for byte in range(256)
)


def find_licenses(
    docs_df: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    *,
    codes: Collection[str] = LICENSE_CODES,
    chars_per_edit: int = 10,
    max_edits: int = 3,
) -> DataFrame:
    """Find all exact and fuzzy license notice matches in each document.

    Texts and notices are normalized to single-space-separated words with A-Z lowercased. Words are runs of ASCII
    letters, digits and non-ASCII characters. An exact match is therefore the notice's whole words in sequence, and
    all exact matches are reported, even if they overlap. A fuzzy match must preserve the notice's numbers and
    ``codes``, and is dropped if a better match overlaps it. Ties are broken by earliest position, then by notice
    sort order.

    Each input row produces one output row, regardless of its ID. Null and empty texts have no words or matches. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.

    Args:
        docs_df: Rows with ``doc_id`` and ``text``.
        notices: Mapping from notice text to license label.
        codes: Lowercase words that must match exactly.
        chars_per_edit: Number of notice characters per allowed insertion, deletion or substitution.
        max_edits: Maximum edit distance, regardless of notice length.

    Returns:
        ``doc_id``, ``n_words`` and ``matches`` in text order. Each match has a ``label``, ``notice``, ``edits``,
        ``score`` (1 minus the edits per character), ``word`` (0-based index of its first word) and ``found``
        (the matched text, from code point ``start`` to ``end``, exclusive).
    """
    if (
        chars_per_edit < 2
        or max_edits < 0
        or not notices
        or not all(map(_split_words, notices))
    ):
        raise ValueError(
            "every notice needs a word, chars_per_edit must be at least 2 and max_edits at least 0"
        )
    matcher = _NoticeSearch(notices, codes, chars_per_edit, max_edits)
    return scan_texts(
        docs_df, matcher.scan, f"n_words bigint, matches array<{MATCH_TYPE}>"
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that word boundaries are characters that must match."""
    return b" ".join([b"", *words, b""]).decode()


class _Hit(NamedTuple):
    """A notice match, with offsets into the normalized text."""

    edits: int
    start: int
    end: int
    notice: str


class _NoticeSearch:
    def __init__(
        self,
        notices: Mapping[str, str],
        codes: Collection[str],
        chars_per_edit: int,
        max_edits: int,
    ):
        self.labels = {
            _join_and_pad(_split_words(notice)): label
            for notice, label in notices.items()
        }
        self.near = {}
        self.unchangeable = {}
        seed_index = defaultdict(list)
        for notice in self.labels:
            tokens = _NUMBER_OR_NAME_PATTERN.findall(notice)
            self.unchangeable[notice] = {
                token for token in tokens if token in codes or token.isdigit()
            }
            allowed_edits = min(len(notice) // chars_per_edit, max_edits)
            self.near[notice] = [
                regex.compile(f"(?:{regex.escape(notice)}){{e<={n + 1}}}")
                for n in range(allowed_edits)
            ]
            boundaries = [
                len(notice) * i // (allowed_edits + 1) for i in range(allowed_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed_index[notice[start:end]].append((notice, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, text: str) -> dict:
        words = _split_words(text)
        normalized = _join_and_pad(words)
        candidates = {
            (notice, end - offset)
            for end, occurrences in self.seeds.iter(normalized)
            for notice, offset in occurrences
        }
        hits = {
            hit
            for notice, start in candidates
            if (hit := self._verify(normalized, notice, start))
        }
        best_hits = (
            sorted(
                _remove_overlaps(hits, len(normalized)),
                key=lambda hit: (hit.start, hit.notice),
            )
            if hits
            else []
        )
        return {
            "n_words": len(words),
            "matches": list(self._located(best_hits, text)) if best_hits else [],
        }

    def _verify(self, normalized: str, notice: str, start: int) -> _Hit | None:
        """Return the match with the fewest edits for a candidate notice at ``start``, or None if verification fails."""
        if start >= 0 and normalized.startswith(notice, start):
            return _Hit(0, start, start + len(notice), notice)
        for edits, pattern in enumerate(self.near[notice], 1):
            if match := pattern.search(
                normalized, max(0, start - edits), start + len(notice) + edits
            ):
                whole_words = normalized[
                    normalized.rfind(" ", 0, match.start() + 1) : normalized.find(
                        " ", match.end() - 1
                    )
                ]
                is_same_license = self.unchangeable[notice].issubset(
                    _NUMBER_OR_NAME_PATTERN.findall(whole_words)
                )
                return _Hit(edits, *match.span(), notice) if is_same_license else None
        return None

    def _located(self, hits: list[_Hit], text: str) -> Iterator[dict]:
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        separator_offsets = list(
            accumulate((end - start + 1 for start, end in spans[:-1]), initial=0)
        )
        for hit in hits:
            first_word, last_word = (
                bisect_right(separator_offsets, offset) - 1
                for offset in (hit.start, hit.end - 2)
            )
            start, end = spans[first_word][0], spans[last_word][1]
            notice_fields = {
                "label": self.labels[hit.notice],
                "notice": hit.notice.strip(),
            }
            score_fields = {
                "edits": hit.edits,
                "score": 1 - hit.edits / len(hit.notice),
            }
            yield notice_fields | score_fields | {
                "word": first_word,
                "start": start,
                "end": end,
                "found": text[start:end],
            }


def _remove_overlaps(hits: set[_Hit], text_length: int) -> Iterator[_Hit]:
    covered = bytearray(text_length)
    for hit in sorted(hits):
        inner_span = slice(hit.start + 1, hit.end - 1)
        if hit.edits == 0 or not any(covered[inner_span]):
            covered[inner_span] = b"\1" * len(covered[inner_span])
            yield hit
