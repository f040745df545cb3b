"""Grade document toxicity with an ordinal regression model over word and stem features.

Spark counts all features in the labelled documents and selects those significantly associated with toxicity. The model
is then fitted on the resulting small, sparse design matrix. Scoring the corpus requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.ordinal import exceedance_probabilities, fit_ordinal
from tickerloom.llm.shingles import compute_shingle_sets
from tickerloom.llm.tables import (
    sample_labels,
    materialize_table,
    select_sanitized_text,
)
from tickerloom.llm.words import (
    Vocabulary,
    Words,
    counts_to_offsets,
    find_run_starts,
    iter_text_chunks,
)

STEM_BYTES = 6

# G-test critical value for a feature's association with toxic documents, at a significance level of about 1e-5.
_MIN_G_STATISTIC = 19.5
_COUNTING_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per feature and one threshold between each pair of adjacent ``grades``."""

    features: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    grade: str = "toxic",
    flag_grades: int = 3,
    max_examples: int = 40_000,
    penalties: tuple[float, float] = (0.3, 0.1),
    seed: int = 0,
) -> SeverityModel:
    """Fit the severity model on labelled documents.

    Labels with a null id, null grade or no matching document are ignored. Exact and near-duplicate texts count once
    per grade. With no labels the model always predicts non-toxic, and with one grade it always predicts that grade.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and the columns referenced by ``grade``.
        grade: SQL expression for an integer severity, where 0 is non-toxic and higher is more severe.
        flag_grades: For binary labels, split the positive examples into this many roughly equal-sized grades by the
            number of toxic features that an initial binary model finds in them. Use 1 to leave the labels unchanged.
        max_examples: Maximum number of training documents, sampled by a hash of their id.
            This bounds the cost of fitting. All features that are significant in the sample are used.
        penalties: L1 and L2 penalties on the weights. The L2 penalty spreads weight across correlated words.
        seed: Sampling seed.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", f"int({grade}) AS grade"
    ).dropna()
    sample = select_sanitized_text(docs).join(
        sample_labels(valid_labels, max_examples, seed), "doc_id"
    )
    examples = materialize_table(_deduplicate_examples(sample), "examples")
    features = _select_significant_features(examples)
    grades, columns = _build_design_matrix(examples, features)

    if flag_grades > 1 and np.unique(grades).tolist() == [0, 1]:
        weights, _ = fit_ordinal(columns, grades, *penalties)
        grades = _split_flags(
            grades,
            [columns[feature] for feature in np.flatnonzero(weights)],
            flag_grades,
        )
    levels, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(columns, ranks, *penalties)
    active_features = Vocabulary(features.hashes[weights > 0])
    return SeverityModel(
        active_features,
        weights[weights > 0],
        thresholds,
        levels if len(levels) else np.zeros(1, int),
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, *, min_probability: float = 0.5
) -> DataFrame:
    """Score each document for toxicity. Weights are additive, so a long benign text cannot dilute a toxic passage.

    Each input row produces one output row, regardless of its id. A null or empty text is scored as having no toxic
    features. Texts are never truncated, other columns are ignored, and empty input produces no rows.

    Returns:
        ``doc_id``, ``expected_severity``, ``grade`` (the median), ``p_toxic`` (the probability of a grade above 0)
        and ``toxic`` (whether ``p_toxic`` exceeds ``min_probability``). Ties are classified as non-toxic.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_indices, feature_indices = _lookup_features(
                chunk["text"], model.features
            )
            exceedance_probs = exceedance_probabilities(
                np.bincount(
                    doc_indices, model.weights[feature_indices], chunk.num_rows
                ),
                model.thresholds,
            )
            grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
            p_toxic = grade_probs[:, model.grades > 0].sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "expected_severity": grade_probs @ model.grades,
                    "grade": model.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                        np.int32
                    ),
                    "p_toxic": p_toxic,
                    "toxic": p_toxic > min_probability,
                }
            )

    schema = "doc_id bigint, expected_severity double, grade int, p_toxic double, toxic boolean"
    return select_sanitized_text(docs).mapInArrow(score_partition, schema)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by id, then by grade and minimum shingle hash (MinHash), which near-duplicates usually share.

    Otherwise, every word in a heavily duplicated toxic text would appear to be associated with toxicity.
    """

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            min_hashes = np.array(
                [
                    shingles[:1].sum()
                    for shingles in compute_shingle_sets(chunk["text"], width=5)
                ]
            )
            yield chunk.append_column("family", pa.array(min_hashes.view(np.int64)))

    unique_docs = sample.groupBy("doc_id").agg(
        *to_aliased_columns(text="min(text)", grade="max(grade)")
    )
    hashed_docs = unique_docs.mapInArrow(
        add_min_hash, "doc_id bigint, text string, grade int, family bigint"
    )
    return hashed_docs.groupBy("family", "grade").agg(
        *to_aliased_columns(doc_id="min(doc_id)", text="min_by(text, doc_id)")
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and hashes for all words, plus the stems of longer words to match their inflections."""
    words = Words.plain(texts)
    doc_indices = words.owners
    is_long_word = words.lengths > STEM_BYTES
    stem_hashes = ~words.hashes(STEM_BYTES)[is_long_word]
    return np.concatenate([doc_indices, doc_indices[is_long_word]]), np.concatenate(
        [words.hashes(), stem_hashes]
    )


def _lookup_features(
    texts: pa.Array, features: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature index) pairs as two arrays, sorted by document."""
    doc_indices, hashes = _extract_features(texts)
    matches, feature_indices = features.find(hashes)
    return np.divmod(
        np.unique(doc_indices[matches] * len(features) + feature_indices),
        max(1, len(features)),
    )


def _select_significant_features(examples: DataFrame) -> Vocabulary:
    """Select features that are significantly more frequent in toxic than in non-toxic examples, using a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _COUNTING_CHUNK_BYTES):
            doc_indices, hashes = _extract_features(chunk["text"])
            order = np.argsort(hashes, kind="stable")
            order = order[find_run_starts(hashes[order], doc_indices[order])]
            offsets = np.append(find_run_starts(hashes[order]), len(order))
            cumulative_toxic = counts_to_offsets(
                chunk["grade"].to_numpy()[doc_indices[order]] > 0
            )[offsets]
            feature_hashes = hashes[order[offsets[:-1]]].view(np.int64)
            yield pa.record_batch(
                {
                    "feature": feature_hashes,
                    "holding": np.diff(offsets),
                    "toxic": np.diff(cumulative_toxic),
                }
            )

    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(grade > 0)").first()
    if n_toxic in (0, n_examples):
        return Vocabulary(np.zeros(0, np.uint64))
    partial_counts = examples.mapInArrow(
        count_features, "feature bigint, holding bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("feature").agg(
        *to_aliased_columns(holding="sum(holding)", toxic="sum(toxic)")
    )

    def log_likelihood_sql(toxic_count: str, row_count: str) -> str:
        return " + ".join(
            f"IF({n} > 0, {n} * ln({n} / ({row_count})), 0)"
            for n in (f"({toxic_count})", f"({row_count} - ({toxic_count}))")
        )

    alt_log_likelihood = f"{log_likelihood_sql('toxic', 'holding')} + {log_likelihood_sql(f'{n_toxic} - toxic', f'{n_examples} - holding')}"
    g_statistics = with_columns(
        counts,
        evidence=f"2 * ({alt_log_likelihood} - ({log_likelihood_sql(str(n_toxic), str(n_examples))}))",
    )
    significant_features = g_statistics.filter(
        f"toxic * {n_examples} > holding * {n_toxic} AND evidence >= {_MIN_G_STATISTIC}"
    )
    return Vocabulary(
        significant_features.select("feature")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_design_matrix(
    examples: DataFrame, features: Vocabulary
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the example grades and, for each feature, the row indices of the examples that contain it."""

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_indices, feature_indices = _lookup_features(chunk["text"], features)
            offsets = np.searchsorted(doc_indices, np.arange(chunk.num_rows + 1))
            feature_lists = pa.ListArray.from_arrays(
                offsets, feature_indices.astype(np.int32)
            )
            yield chunk.select(["doc_id", "grade"]).append_column(
                "features", feature_lists
            )

    table = (
        examples.mapInArrow(
            encode_features, "doc_id bigint, grade int, features array<int>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = table["features"].combine_chunks()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    rows_by_feature = row_indices[np.argsort(feature_indices)]
    offsets = counts_to_offsets(np.bincount(feature_indices, minlength=len(features)))
    return table["grade"].to_numpy(), [
        rows_by_feature[start:end] for start, end in zip(offsets, offsets[1:])
    ]


def _split_flags(
    flags: np.ndarray, toxic_columns: list[np.ndarray], n_grades: int
) -> np.ndarray:
    feature_counts = np.bincount(
        np.concatenate([np.zeros(0, int), *toxic_columns]), minlength=len(flags)
    )
    bin_edges = np.quantile(
        feature_counts[flags > 0], np.arange(1, n_grades) / n_grades
    )
    return flags * (1 + np.searchsorted(np.unique(bin_edges), feature_counts))
