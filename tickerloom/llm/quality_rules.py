"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only DataFrame operations.

A rule rejects a document if its metric exceeds a cutoff. For each stratum and rule, an exact binomial test on the
labelled good documents tests the null hypothesis "this cutoff exceeds the rule's false rejection budget". Cutoffs are
tested in a fixed sequence from loosest to strictest, which needs no multiple-testing correction; tests across rules
and strata get a Bonferroni correction. Of the certified cutoffs, the one with the fewest holdout errors is used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.folds import let
from tickerloom.llm.spread import materialize_for_join
from tickerloom.llm.tables import materialize_table, select_sanitized_text

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Ratios in [0, 1]; higher values indicate lower quality.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}

# Cutoffs are multiples of 0.001, so a stratum of any size aggregates to about this many histogram rows per rule.
_CUTOFF_GRID_STEPS = 1000
# Above this many distinct repeated trigrams, positions are found by sorting instead of scanning. Results are the same.
_MAX_SCANNED_REPEATS = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Mapping[str, str] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality metrics and flag the documents that pass ``BASE_RULE`` and their stratum's calibrated rules.

    With probability ``confidence``, the rules together reject at most ``max_false_rejection`` of the good documents
    that pass the base rule, in all strata simultaneously. This assumes that the labelled documents are a random sample
    of their stratum. A stratum with too few labels to certify a cutoff falls back to the base rule alone.

    A null text has no words and fails the base rule. Null is treated as a separate stratum. A metric equal to its
    cutoff passes. Rows with a null or duplicate id are evaluated like any other; a labelled id counts once.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    Args:
        docs: Rows with ``doc_id``, ``text`` and any columns that ``stratum`` references.
        labels: The holdout set: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null means unlabelled.
        stratum: SQL expression for the groups within which the guarantee holds.
        rules: Maps each rule name to a SQL expression over ``MEASURES`` for a ratio in [0, 1], where higher is worse.

    Returns:
        One row per input row: ``doc_id``, the ``MEASURES`` (see ``measure_texts``), ``base_failed``, ``kept``,
        ``stratum`` and the names of the ``failed_rules``.
    """
    metrics_df = measure_texts(
        select_sanitized_text(docs, f"string({stratum}) AS stratum")
    )
    metrics_df = with_columns(
        materialize_table(metrics_df, "measures"), base_failed=BASE_RULE
    )
    holdout_df = (
        metrics_df.filter("NOT base_failed")
        .join(labels.select("doc_id", "quality").dropna(), "doc_id")
        .distinct()
    )
    cutoffs_df = calibrate_cutoffs(holdout_df, rules, max_false_rejection, confidence)

    stratum_cutoffs_df = cutoffs_df.groupBy(F.col("stratum").alias("calibrated")).agg(
        *to_aliased_columns(
            cutoffs="map_from_entries(collect_list(struct(rule, cutoff)))"
        )
    )
    joined_df = metrics_df.join(
        materialize_for_join(stratum_cutoffs_df, "cutoffs"),
        F.expr("stratum <=> calibrated"),
        "left",
    )
    failed_rule_cols = (
        F.when(_round_up_to_grid(ratio_expr) > F.col("cutoffs")[name], name)
        for name, ratio_expr in rules.items()
    )
    evaluated_df = joined_df.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rule_cols))
    )
    kept_expr = "NOT base_failed AND size(failed_rules) = 0 AS kept"
    return evaluated_df.selectExpr(
        "doc_id", *MEASURES, "base_failed", kept_expr, "stratum", "failed_rules"
    )


def measure_texts(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the ``MEASURES`` columns. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>`` and ``n_capitals`` the
    uppercase letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    token_cols = {
        "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    }
    metric_cols = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _words_in_repeated_windows),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    metrics_df = df.withColumns(token_cols).withColumns(
        {name: count.cast("bigint") for name, count in metric_cols.items()}
    )
    return metrics_df.drop("text", *token_cols)


def calibrate_cutoffs(
    holdout: DataFrame,
    rules: Mapping[str, str],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select a cutoff per stratum and rule from holdout rows with ``stratum``, ``quality`` and the metric columns.

    Returns ``stratum``, ``rule``, ``cutoff``, and the holdout's ``good_rejected``, ``bad_rejected`` and ``n_good``.
    A rule is omitted if no cutoff is certified, or if none rejects more bad documents than good ones.
    """
    if not (rules and 0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "there must be a rule, max_false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
        )
    levels_by_rule = F.create_map(
        *(
            col
            for name, ratio_expr in rules.items()
            for col in (F.lit(name), _round_up_to_grid(ratio_expr))
        )
    )
    levels_df = holdout.select(
        "stratum", "quality", F.explode(levels_by_rule).alias("rule", "level")
    )
    count_cols = to_aliased_columns(
        good="count_if(quality > 0)", bad="count_if(quality <= 0)"
    )
    histogram_df = materialize_table(
        levels_df.groupBy("stratum", "rule", "level").agg(*count_cols), "histogram"
    )
    num_tests = len(rules) * max(1, histogram_df.select("stratum").distinct().count())

    rule_window = Window.partitionBy("stratum", "rule")
    desc_window = rule_window.orderBy(F.desc("level"))
    rejected_cols = {
        f"{label}_rejected": F.sum(label).over(desc_window) for label in ("good", "bad")
    }
    # All cutoffs between two adjacent levels reject the same labelled rows, so use the midpoint as the candidate.
    midpoint = (
        F.floor(
            (
                F.round(
                    (F.col("level") + F.lead("level").over(desc_window))
                    * _CUTOFF_GRID_STEPS
                )
                - 1
            )
            / 2
        )
        / _CUTOFF_GRID_STEPS
    )
    candidates_df = histogram_df.withColumns({"cutoff": midpoint, **rejected_cols})
    candidate_expr = "struct(good_rejected - bad_rejected AS loss, good_rejected, bad_rejected, cutoff)"
    aggregated_df = candidates_df.groupBy("stratum", "rule").agg(
        *to_aliased_columns(
            n_good="sum(good)", options=f"collect_list({candidate_expr})"
        )
    )

    def select_best_cutoff(max_failures: Column) -> Column:
        certified = F.filter(
            "options",
            lambda candidate: candidate["cutoff"].isNotNull()
            & (candidate["good_rejected"] <= max_failures),
        )
        return F.array_min(certified)

    max_failures = max_allowed_failures(
        F.col("n_good"), max_false_rejection / len(rules), (1 - confidence) / num_tests
    )
    selected_df = aggregated_df.select(
        "stratum",
        "rule",
        "n_good",
        F.inline(F.array(let(max_failures, select_best_cutoff))),
    )
    return selected_df.filter("loss < 0").select(
        "stratum", "rule", "cutoff", "good_rejected", "bad_rejected", "n_good"
    )


def max_allowed_failures(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest ``k`` with ``P(Binomial(trials, rate) <= k) <= significance``, or -1 if there is none.

    ``significance`` must be below 0.5.
    """

    def make_state(log_pmf: Column, cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"),
            cdf.alias("tail"),
            max_k.cast("bigint").alias("most"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_term"])
        next_log_pmf = acc["log_term"] + F.log(
            (trials - k) / (k + 1) * (rate / (1 - rate))
        )
        return make_state(
            next_log_pmf, cdf, F.when(cdf <= significance, k).otherwise(acc["most"])
        )

    initial_state = make_state(trials * F.log1p(F.lit(-rate)), F.lit(0.0), F.lit(-1))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)), initial_state, add_term
    )["most"]


def _round_up_to_grid(ratio_expr: str) -> Column:
    """Clamp a ratio to [0, 1] and round it up to the cutoff grid."""
    return (
        F.ceil(
            F.least(F.greatest(F.expr(ratio_expr), F.lit(0.0)), F.lit(1.0))
            * _CUTOFF_GRID_STEPS
        )
        / _CUTOFF_GRID_STEPS
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting the trigrams' 64-bit hashes makes duplicates adjacent, so long texts take ``O(n log n)`` time. Most texts
    have few or no repeated trigrams, so positions are looked up only after the duplicate hashes are known.
    """

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.array_distinct(
            F.filter(
                sorted_hashes, lambda value, idx: value == F.get(sorted_hashes, idx + 1)
            )
        )

    def find_repeat_starts(hashes: Column) -> Column:
        return let(
            let(F.sort_array(hashes), find_duplicates),
            lambda duplicates: _find_duplicate_positions(hashes, duplicates),
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    trigram_hashes = F.transform(
        first_words, lambda word, pos: F.xxhash64(word, words[pos + 1], words[pos + 2])
    )
    covered_positions = F.transform(
        let(trigram_hashes, find_repeat_starts),
        lambda pos: F.array(pos, pos + 1, pos + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicate_positions(hashes: Column, duplicates: Column) -> Column:
    """Return the positions of ``duplicates``, which must be the values that occur more than once in ``hashes``."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return entry["hash"].isin(
                F.get(sorted_entries, idx - 1)["hash"],
                F.get(sorted_entries, idx + 1)["hash"],
            )

        return F.filter(sorted_entries, is_duplicate)["at"]

    scan_positions = F.array_compact(
        F.transform(
            hashes, lambda value, pos: F.when(F.array_contains(duplicates, value), pos)
        )
    )
    indexed_hashes = F.transform(
        hashes, lambda value, pos: F.struct(value.alias("hash"), pos.alias("at"))
    )
    sort_positions = let(F.sort_array(indexed_hashes), find_adjacent_duplicates)
    return (
        F.when(F.size(duplicates) == 0, F.array())
        .when(F.size(duplicates) <= _MAX_SCANNED_REPEATS, scan_positions)
        .otherwise(sort_positions)
    )
