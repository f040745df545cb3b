"""Detect secrets using fixed rules and similarity to known credential formats.

Every long run of key characters is a candidate. One automaton is fitted per kind of labelled credential, plus a
background model for the candidates that match neither a rule nor one of those formats, which are mostly long words. A
candidate is a secret if it is far more likely under a credential format than under both the background model and a
random baseline.

Any other run of characters from the known credentials' alphabet is scored too, if it is at least as long as the
shortest credential. Most such runs are ordinary words, so they must also pass the threshold against a word model.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import log2
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.automata import Automaton
from tickerloom.llm.rowwise import scan_texts

# Kinds detected by rules: a value assigned to a name like "password", a cloud access key id, a long hex string.
RULE_KINDS = ("assign", "access", "hex")
SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, bits: double>"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 6
# Number of equally likely lengths in the random baseline. Longer values use their own length instead.
_LENGTHS = 128
_VALUE_CACHE_SIZE = 2**17
_CANDIDATE_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_WORD_PATTERN = re.compile(r"\b[A-Za-z]{4,}")
_WORD_KIND = "\0word"
_CANDIDATE_RULE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_CHAR_CLASS_SIZES = {
    re.compile("[0-9]"): 10,
    re.compile("[a-z]"): 26,
    re.compile("[A-Z]"): 26,
    re.compile("[+/_.=-]"): 6,
}


class CredentialFormats:
    """One automaton per credential kind, plus a background model of benign candidates fitted on unlabelled examples.

    Unlabelled examples include any secrets that appear without context. Those that a format scores at least
    ``min_bits`` above the random baseline and the word model are excluded from the background model. Otherwise, the
    more often a format leaked, the more benign it would look.
    """

    def __init__(self, examples: Mapping[str | None, list[str]], min_bits: float = 8.0):
        self.words = Automaton(examples.get(_WORD_KIND, ()))
        labelled = {
            kind: values
            for kind, values in examples.items()
            if kind not in (None, _WORD_KIND)
        }
        self.automata = {kind: Automaton(values) for kind, values in labelled.items()}
        benign_values = (
            value
            for value in examples.get(None, ())
            if (self.best(value, self.words)[0] or 0) < min_bits
        )
        self.background = Automaton(benign_values)
        credentials = [value for values in labelled.values() for value in values]
        alphabet = re.escape("".join(sorted(set().union(*credentials))))
        self.least = min(map(len, credentials), default=1)
        self.runs = [
            re.compile(f"[A-Za-z0-9+/_\\-{chars}]{{{self.least},}}")
            for chars in (alphabet, "")
            if credentials
        ]
        self._margins: dict[str, float | None] = {}

    def best(
        self, value: str, reference: Automaton | None = None
    ) -> tuple[float | None, str | None]:
        """Return the log-likelihood ratio in bits and the kind of the most likely format.

        The ratio is against the likelier of the random baseline and ``reference`` (the background model by default).
        The random baseline draws each character uniformly from the character classes in the value, so a plain number
        is not mistaken for a hex key just because it has no non-hex letters.
        """
        if not self.automata:
            return None, None
        log_prob, kind = max(
            (automaton.log_likelihood(value), kind)
            for kind, automaton in self.automata.items()
        )
        alphabet_size = sum(
            size
            for char_class, size in _CHAR_CLASS_SIZES.items()
            if char_class.search(value)
        )
        random_log_prob = -len(value) * log2(alphabet_size or len(set(value))) - log2(
            max(len(value), _LENGTHS)
        )
        return (
            log_prob
            - max(
                random_log_prob, (reference or self.background).log_likelihood(value)
            ),
            kind,
        )

    def stands_out(self, value: str, min_bits: float) -> bool:
        """Return whether a format scores ``value`` at least ``min_bits`` above background, random and word models."""
        if value not in self._margins:
            if len(self._margins) >= _VALUE_CACHE_SIZE:
                self._margins.clear()
            self._margins[value] = (
                self.best(value)[0] if len(value) >= self.least else None
            )
        score = self._margins[value]
        return (
            score is not None
            and score >= min_bits
            and self.best(value, self.words)[0] >= min_bits
        )


def find_secrets(
    docs: DataFrame, formats: CredentialFormats | None = None, *, min_bits: float = 8.0
) -> DataFrame:
    """Find the secrets in every text.

    Rule matches are leftmost and do not overlap within a kind. They are always reported; an assignment needs a value of
    at least six characters, and its span includes the name. Any other candidate is reported as ``like_<kind>`` if it
    scores at least ``min_bits``. Each input row produces one output row regardless of its id; a null or empty text has
    no spans. Texts are never truncated, extra columns are ignored, and empty input produces no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        formats: Output of ``learn_formats``. By default, formats are learned from ``docs`` in a separate pass.
        min_bits: Minimum base-2 log-likelihood ratio for a candidate to be reported as a secret.

    Returns:
        A DataFrame with ``doc_id`` and ``spans``. Spans are sorted by start, then in ``RULE_KINDS`` order. Each has a
        ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a score in ``bits``, which is null if no
        format is known. The secret values are never returned or stored.
    """
    formats = formats or learn_formats(docs, min_bits=min_bits)

    def iter_spans(text: str) -> Iterator[tuple]:
        reported_mask = bytearray(len(text))
        for kind, start, end, value in _iter_findings(text):
            score, best_kind = formats.best(value)
            if kind or (best_kind and score >= min_bits):
                reported_mask[start:end] = b"\1" * (end - start)
                yield kind or f"like_{best_kind}", start, end, score
        for pattern in formats.runs:
            likely_secrets = {
                run
                for run in set(pattern.findall(text))
                if formats.stands_out(run.rstrip("."), min_bits)
            }
            for match in pattern.finditer(text) if likely_secrets else ():
                start, value = match.start(), match[0].rstrip(".")
                if match[0] in likely_secrets and not any(
                    reported_mask[start : match.end()]
                ):
                    reported_mask[start : match.end()] = b"\1" * len(match[0])
                    score, best_kind = formats.best(value)
                    yield f"like_{best_kind}", start, start + len(value), score

    return scan_texts(
        docs,
        lambda text: {"spans": sorted(iter_spans(text), key=itemgetter(1))},
        f"spans array<{SPAN_TYPE}>",
    )


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    *,
    min_bits: float = 8.0,
    max_examples: int = 1000,
    max_sample_chars: int = 2**18,
    max_kinds: int = 100,
) -> CredentialFormats:
    """Learn formats from the rule matches in ``docs`` and from optional ``credentials`` (``kind``, ``value``).

    Each automaton is fitted on a sample of its distinct values, selected by hash regardless of length. Sampling stops
    at ``max_examples`` values, or after the value that brings the total to ``max_sample_chars`` characters. Raises
    ``ValueError`` if ``credentials`` has more than ``max_kinds`` kinds. Credentials with a null kind, or a null or
    empty value, are ignored.
    """

    def extract_examples(text: str) -> dict:
        findings = list(_iter_findings(text))
        word = _WORD_PATTERN.search(text, len(text) // 2)
        if word and not any(
            finding.start <= word.start() < finding.end for finding in findings
        ):
            findings.append(_Finding(_WORD_KIND, *word.span(), word[0]))
        return {"found": list({(finding.kind, finding.value) for finding in findings})}

    examples_df = scan_texts(
        docs, extract_examples, "found array<struct<kind: string, value: string>>"
    ).selectExpr("inline(found)")
    if credentials is not None:
        if credentials.select("kind").dropna().distinct().count() > max_kinds:
            raise ValueError(f"the credentials are of more than {max_kinds} kinds")
        examples_df = examples_df.union(credentials.select("kind", "value").dropna())
    return CredentialFormats(
        _sample_values_by_kind(
            examples_df.filter("value != ''").distinct(), max_examples, max_sample_chars
        ),
        min_bits,
    )


def _sample_values_by_kind(
    values: DataFrame, max_examples: int, max_chars: int
) -> dict[str | None, list[str]]:
    """Sample each kind's values by hash, downsampling on the executors to about twice the target before collecting."""
    hashed_df = with_columns(values, lot="shiftrightunsigned(xxhash64(value), 32)")
    fraction = (
        f"(2 * least({max_examples}, {max_chars} / avg(length(value))) + 50) / count(*)"
    )
    thresholds_df = hashed_df.groupBy(F.col("kind").alias("counted")).agg(
        *to_aliased_columns(limit=f"{fraction} * {2**32}")
    )
    # Avoid a semi-join: Spark would push it below the shuffle and scan the texts once for each side of the join.
    sampled_df = hashed_df.join(
        F.broadcast(thresholds_df), F.expr("kind <=> counted AND lot < limit")
    ).select("lot", "value", "kind")
    examples = defaultdict(list)
    char_counts = Counter()
    for _, value, kind in sorted(sampled_df.collect(), key=itemgetter(0, 1)):
        if len(examples[kind]) < max_examples and char_counts[kind] < max_chars:
            examples[kind].append(value)
            char_counts[kind] += len(value)
    return examples


class _Finding(NamedTuple):
    kind: str | None
    start: int
    end: int
    value: str


def _iter_findings(text: str) -> Iterator[_Finding]:
    """Yield rule matches, plus the candidates that overlap no rule match, with ``kind`` set to None."""
    assignment_mask = bytearray(len(text))
    for match in (
        _ASSIGNMENT_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    ):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            assignment_mask[match.start() : match.end()] = b"\1" * len(match[0])
            yield _Finding("assign", *match.span(), match[2])
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        start, end = candidate.span()
        rule_matches = [
            _Finding(kind, *match.span(), match[0])
            for kind, pattern in _CANDIDATE_RULE_PATTERNS.items()
            for match in pattern.finditer(text, start, end)
        ]
        yield from (
            rule_matches
            if rule_matches or any(assignment_mask[start:end])
            else [_Finding(None, start, end, candidate[0])]
        )
