"""Test secret detection by rule and by inferred format. All keys and passwords in this file are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import log, log2, sqrt
from string import ascii_letters, ascii_uppercase, digits

import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    collect_rows,
)
from tickerloom.llm.automata import Automaton
from tickerloom.llm.credentials import RULE_KINDS, find_secrets, learn_formats

HEX = "0123456789abcdef"


def random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "A1" * 8,
        "ab12" * 3,
        "é\U0001f511",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        "token: token: abcdefgh"
    ]
    actual = collect_by_id(find_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["spans"]
        ]
        assert [
            span for span in spans if span[0] in RULE_KINDS
        ] == reference_secret_spans(text)
    assert {
        kind for text in texts for kind, _, _ in reference_secret_spans(text)
    } == set(RULE_KINDS)


def test_state_merging_learns_prefix_and_loop():
    rng = random.Random(0)
    automaton = Automaton(
        "key_" + "ab" * (1 + int(rng.expovariate(0.5))) for _ in range(2000)
    )
    assert len(automaton.moves) <= 8
    assert automaton.log_likelihood("key_" + "ab" * 40) > automaton.log_likelihood(
        "yek_baba"
    )
    assert sum(
        2 ** automaton.log_likelihood("key_" + "ab" * repeats)
        for repeats in range(1, 60)
    ) == pytest.approx(1, 0.01)


def reference_state_merging(examples: list[str], value: str) -> tuple[int, float]:
    """Return the number of states and the log2 likelihood of ``value``.

    Each state is identified by a prefix, and all counts are recomputed after every merge.
    """
    retained_states = [""]
    merged_into = {}
    tolerance = sqrt(log(2 * len(examples)) / 2)

    def get_next_state(state: str, symbol: str) -> str:
        return merged_into.get(state + symbol, state + symbol)

    def compute_distance(left: str, right: str) -> float:
        a, b = counts[left], counts[right]
        return max(
            abs(a[symbol] / a.total() - b[symbol] / b.total()) for symbol in a | b
        )

    def are_compatible(left: str, right: str) -> bool:
        if compute_distance(left, right) > tolerance * (
            counts[left].total() ** -0.5 + counts[right].total() ** -0.5
        ):
            return False
        return all(
            are_compatible(get_next_state(left, symbol), right + symbol)
            for symbol in counts[left] & counts[right]
            if symbol
        )

    while True:
        counts = defaultdict(Counter)
        for example in examples:
            state = ""
            for symbol in (*example, ""):
                counts[state][symbol] += 1
                state = get_next_state(state, symbol)
        if not (
            frontier := [
                state
                for state in counts
                if state[:-1] in retained_states and state not in retained_states
            ]
        ):
            break
        candidate = max(frontier, key=lambda state: counts[state].total())
        if compatible_states := [
            state for state in retained_states if are_compatible(state, candidate)
        ]:
            merged_into[candidate] = max(
                compatible_states, key=lambda state: counts[state].total()
            )
        else:
            retained_states.append(candidate)

    symbol_counts, state, log_likelihood = sum(counts.values(), Counter()), "", 0
    for symbol in (*value, ""):
        prior = (symbol_counts[symbol] + 1 / 96) / (symbol_counts.total() + 1)
        log_likelihood += log2(
            (counts[state][symbol] + prior) / (counts[state].total() + 1)
        )
        state = get_next_state(state, symbol) if counts[state][symbol] else state
    return len(retained_states), log_likelihood


@pytest.mark.parametrize("value", ["k-001x", "sk-1", "k-x0", "?"])
def test_state_merging_and_scoring_match_reference(value):
    rng = random.Random(3)
    bodies = (
        "".join(rng.choices("01", (3, 1), k=int(rng.expovariate(0.3))))
        for _ in range(3000)
    )
    examples = [
        rng.choices(["k-", "sk-"], (2, 1))[0] + body + "x" * (rng.random() < 0.2)
        for body in bodies
    ]
    automaton = Automaton(examples)
    assert (len(automaton.moves), automaton.log_likelihood(value)) == pytest.approx(
        reference_state_merging(examples, value)
    )


@pytest.mark.parametrize(
    ("leaked", "length"), [(1, 20), (20, 20), (500, 20), (20, 300)]
)
def test_detects_leaked_keys_regardless_of_count_and_length(spark, leaked, length):
    rng = random.Random(leaked)
    keys = [
        "vnd_live_" + random_string(rng, ascii_letters + digits, length)
        for _ in range(200 + leaked)
    ]
    known_secrets = spark.createDataFrame(
        [("vendor", key) for key in keys[:200]], "kind string, value string"
    )
    non_secrets = [
        "".join(generate_words(rng, 8)).replace("é", "e").replace("ü", "u")
        for _ in range(100)
    ]
    docs = documents(
        spark,
        [
            *(f"see {key}." for key in keys[200:]),
            *non_secrets,
            random_string(rng, ascii_letters, length),
        ],
    )
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(find_secrets(docs, learn_formats(docs, known_secrets)))
        if row["spans"]
    }
    assert flagged_ids == set(range(leaked))


def test_inferred_formats_detect_secrets_missed_by_rules_without_false_positives(spark):
    rng = random.Random(1)
    known_secrets = spark.createDataFrame(
        [
            ("vendor", "vnd_live_" + random_string(rng, ascii_letters, 20))
            for _ in range(200)
        ]
        + [(None, "x"), ("vendor", None)],
        "kind string, value string",
    )
    rule_matched_texts = [
        f"token = {random_string(rng, HEX, 32)} AKIA{random_string(rng, ascii_uppercase + digits, 16)}"
        for _ in range(200)
    ]
    non_secrets = [
        "".join(generate_words(rng, 8)).replace("é", "e").replace("ü", "u")
        for _ in range(300)
    ]
    non_secrets += [
        random_string(rng, digits, 16),
        "/usr/local/share/documentation",
        "AbstractSingletonFactoryBean",
        "-" * 40,
    ]
    standalone_secrets = {
        "like_vendor": "vnd_live_" + random_string(rng, ascii_letters, 20),
        "like_hex": random_string(rng, HEX, 22),
    }
    docs = documents(
        spark,
        [
            *(f"see {value}." for value in standalone_secrets.values()),
            *non_secrets,
            *rule_matched_texts,
        ],
    )

    actual = collect_by_id(find_secrets(docs, learn_formats(docs, known_secrets)))
    for doc_id, (kind, value) in enumerate(standalone_secrets.items()):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["spans"]
        ] == [(kind, 4, 4 + len(value))]
    assert not any(
        actual[len(standalone_secrets) + index]["spans"]
        for index in range(len(non_secrets))
    )


def test_detects_standalone_short_and_dotted_credentials(spark):
    rng = random.Random(2)
    # These keys are synthetic test data.
    short_keys = [("short", "vk_" + random_string(rng, digits, 8)) for _ in range(200)]
    dotted_keys = [
        ("dotted", f"sg.{random_string(rng, HEX, 10)}.{random_string(rng, HEX, 10)}")
        for _ in range(200)
    ]
    standalone_secrets = [short_keys.pop(), dotted_keys.pop()]
    known_secrets = spark.createDataFrame(
        short_keys + dotted_keys, "kind string, value string"
    )
    docs = documents(
        spark,
        [
            *(f"see {value}." for _, value in standalone_secrets),
            *(generate_words(rng, 50) for _ in range(200)),
        ],
    )
    rows = collect_rows(
        find_secrets(docs, learn_formats(docs, known_secrets)).orderBy("doc_id")
    )
    spans = [
        (span["kind"], span["start"], span["end"])
        for row in rows
        for span in row["spans"]
    ]
    assert spans == [
        (f"like_{kind}", 4, 4 + len(value)) for kind, value in standalone_secrets
    ]


def test_handles_edge_case_rows_long_trailing_key_and_empty_input(spark):
    rows = collect_rows(
        find_secrets(
            documents(spark, ["é " * 500_000 + "f0" * 50_000, *make_edge_case_rows()])
        )
    )
    assert len(rows) == 1 + len(make_edge_case_rows())
    assert [(span["start"], span["end"]) for row in rows for span in row["spans"]] == [
        (1_000_000, 1_100_000)
    ]
    assert find_secrets(documents(spark, [])).isEmpty()
