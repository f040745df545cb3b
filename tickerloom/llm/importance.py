"""Select documents that resemble a target distribution using importance resampling (DSIR; Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k``
documents without replacement, with probability proportional to weight.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.sql import with_columns
from tickerloom.llm.spread import with_exclusive_prefix_sums
from tickerloom.llm.sums import sum_partition_arrays
from tickerloom.llm.tables import (
    sample_labels,
    materialize_table,
    select_sanitized_text,
)
from tickerloom.llm.words import (
    ODD_MULTIPLIER,
    SPLIT_KEEP_PUNCTUATION,
    Words,
    mix64,
    iter_text_chunks,
)


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    *,
    keep_share: float | None = None,
    bucket_bits: int = 14,
    max_targets: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Weight documents by similarity to the positively labelled ones, and sample a fraction of the corpus by weight.

    The raw model is fitted on all documents. Texts with no words get a log weight of 0. If the target is empty, all
    log weights are 0 and sampling is uniform. Rows are sampled individually, including those with null or duplicate
    ids; ties are broken by smallest id. Texts are never truncated, extra columns are ignored, and empty input returns
    no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``quality``. Quality above 0 marks a target; null means unlabelled.
        keep_share: Fraction of rows to sample. Defaults to the fraction of positive labels, or 1 if there are no labels.
        bucket_bits: Each model uses ``2**bucket_bits`` hash buckets.
        max_targets: Maximum number of labelled documents used to fit the target model, sampled by id hash.
        seed: Random seed for the target sample and the Gumbel noise.

    Returns:
        One row per input row with ``doc_id``, ``n_grams``, ``log_weight``, the Gumbel-perturbed ``key``, its zero-based
        ``rank``, and ``kept``.
    """
    if keep_share is None:
        (keep_share,) = labels.selectExpr("coalesce(avg(int(quality > 0)), 1D)").first()
    if not 0 <= keep_share <= 1:
        raise ValueError(
            f"the share to keep must lie between 0 and 1, got {keep_share}"
        )
    positive_labels = (
        labels.filter("quality > 0")
        .selectExpr("bigint(doc_id) AS doc_id", "true AS is_target")
        .distinct()
    )
    flagged_docs = (
        select_sanitized_text(docs)
        .join(sample_labels(positive_labels, max_targets, seed), "doc_id", "left")
        .fillna(False)
    )
    log_ratios = _compute_log_ratios(*_count_ngrams(flagged_docs, bucket_bits))

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            text_indices, buckets = hash_ngrams(chunk["text"], bucket_bits)
            n_grams = np.bincount(text_indices, minlength=chunk.num_rows)
            log_weight = np.bincount(
                text_indices, log_ratios[buckets], chunk.num_rows
            ).astype(float)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_grams": n_grams,
                    "log_weight": log_weight,
                }
            )

    weighted_docs = select_sanitized_text(docs).mapInArrow(
        compute_log_weights, "doc_id bigint, n_grams bigint, log_weight double"
    )
    return gumbel_top_share(
        materialize_table(weighted_docs, "weights"), keep_share, seed
    )


def gumbel_top_share(weighted_docs: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Apply Gumbel top-k sampling to rows of ``doc_id`` and ``log_weight``, adding ``key``, ``rank`` and ``kept``.

    The noise is derived from a hash of the id, so task retries are deterministic. Exact ranks are computed over sorted
    range partitions, so the selected rows, which may be most of the corpus, are never shuffled into a single task.
    """
    uniform_sql = (
        f"(shiftrightunsigned(xxhash64(doc_id, {seed}, 'gumbel'), 12) + 0.5D) / {2**52}"
    )
    keyed_docs = with_columns(weighted_docs, key=f"log_weight - ln(-ln({uniform_sql}))")
    ranked_docs = with_exclusive_prefix_sums(
        with_columns(keyed_docs, descending="-key"), ["descending", "doc_id"], rank="1"
    )
    return with_columns(
        ranked_docs.drop("descending"),
        kept=f"rank < {round(fraction * weighted_docs.count())}",
    )


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Case is preserved and punctuation runs count as words. Bigrams of a repeated word share one extra bucket, since
    repetition is the same signal regardless of the word.
    """
    words = Words.split(texts, SPLIT_KEEP_PUNCTUATION)
    hashes = words.hashes()
    text_indices = words.owners
    shift = 64 - bucket_bits
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    first = hashes[bigram_starts]
    second = hashes[bigram_starts + 1]
    bigram_buckets = np.where(
        first == second,
        np.uint64(2**bucket_bits),
        mix64(first * ODD_MULTIPLIER + second) >> shift,
    )
    return np.concatenate([text_indices, text_indices[bigram_starts]]), np.concatenate(
        [hashes >> shift, bigram_buckets]
    ).view(np.int64)


def _count_ngrams(flagged_docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per bucket for the target documents and for the full corpus."""

    def accumulate_counts(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for chunk in iter_text_chunks(batches):
            text_indices, buckets = hash_ngrams(chunk["text"], bucket_bits)
            in_target = chunk["is_target"].to_numpy(zero_copy_only=False)[text_indices]
            counts[0] += np.bincount(buckets[in_target], minlength=counts.shape[1])
            counts[1] += np.bincount(buckets, minlength=counts.shape[1])

    return sum_partition_arrays(
        flagged_docs, (2, 2**bucket_bits + 1), accumulate_counts
    )


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Return the log ratio of target to raw probability per bucket.

    The target is smoothed towards the raw distribution, so buckets with little target evidence have a ratio near 1.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + len(target_counts) * raw_probs
    return (
        np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)
        if target_counts.any()
        else np.zeros(len(target_counts))
    )
