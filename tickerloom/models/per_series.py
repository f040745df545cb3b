"""Train a separate meta-model for each universe and ticker.

MLlib distributes one large model across the cluster and needs dozens of jobs to do so. Here there is one model per
series, each trained on a few dozen rows, so Spark partitions by series instead and each forest is fitted in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.columns import MEMBER_KEYS
from tickerloom.models.meta import FEATURE_ARRAY, ForestSettings
from tickerloom.operators.skew import repartition_for_parallelism

_SCHEMA = """universe_id bigint, ticker string, date date, split string, meta_label int,
    probability double, prediction int, test_accuracy double"""


def score_each_series(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit on each series' 'train' rows and score all its rows. A series has at most one row per scored session."""
    trees = settings.trees
    seed = settings.seed
    max_depth = settings.max_depth
    features_per_split = settings.features_per_split

    def fit_and_score(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        x = series["x"].combine_chunks().flatten().to_numpy().reshape(len(series), -1)
        y = series["meta_label"].to_numpy()
        is_train = series["split"].to_numpy() == "train"
        probability = fit_predict_forest(
            x[is_train], y[is_train], x, trees, seed, max_depth, features_per_split
        )
        prediction = (probability > 0.5).astype(np.int32)
        accuracy = np.full(len(series), np.mean(prediction[~is_train] == y[~is_train]))
        scores = {
            "probability": probability,
            "prediction": prediction,
            "test_accuracy": accuracy,
        }
        return pa.table(
            {name: series[name] for name in series.column_names[:-1]} | scores
        )

    features_df = df.selectExpr(
        *MEMBER_KEYS, "date", "split", "meta_label", f"{FEATURE_ARRAY} AS x"
    )
    return (
        repartition_for_parallelism(features_df, *MEMBER_KEYS)
        .groupBy(*MEMBER_KEYS)
        .applyInArrow(fit_and_score, _SCHEMA)
    )


def fit_predict_forest(
    x: np.ndarray,
    y: np.ndarray,
    x_score: np.ndarray,
    trees: int,
    seed: int,
    max_depth: int,
    tried: int,
) -> np.ndarray:
    """Fit a random forest on ``x`` and the 0/1 labels ``y``; return the class 1 probability of each ``x_score`` row.

    All trees are grown together, level by level, with ``tried`` candidate features per split. The rows to score are
    routed through each split as it is made, so no tree is ever stored. Each active node is a row of ``weights`` (its
    bootstrap count of each training row) and of ``in_node`` (a mask of the ``x_score`` rows that reach it).
    """
    votes = np.zeros(len(x_score))
    if not len(y):
        return votes
    rng = np.random.default_rng(seed)
    weights = rng.multinomial(len(y), np.full(len(y), 1 / len(y)), size=trees).astype(
        float
    )
    in_node = np.ones((trees, len(x_score)), dtype=bool)
    ranks = (x[:, None] > x).sum(axis=1).astype(float)
    sort_idx = np.argsort(x.T)
    sorted_values = np.sort(x.T)
    presorted = (
        sort_idx,
        sorted_values,
        y[sort_idx].astype(np.int32),
        np.diff(sorted_values, append=np.inf) > 0,
    )
    for depth in range(max_depth + 1):
        num_samples = weights.sum(axis=1)
        num_positives = weights @ y
        has_variance = (
            num_samples[:, None] * (weights @ ranks**2) > (weights @ ranks) ** 2
        )
        can_split = (
            (0 < num_positives)
            & (num_positives < num_samples)
            & has_variance.any(axis=1)
            & (depth < max_depth)
        )
        votes += (num_positives / num_samples)[~can_split] @ in_node[~can_split]
        if not can_split.any():
            break
        weights = weights[can_split]
        in_node = in_node[can_split]
        has_variance = has_variance[can_split]
        candidates = np.argsort(rng.random(has_variance.shape) - has_variance, axis=1)[
            :, :tried
        ]
        feature, threshold = _find_best_splits(
            weights.astype(np.int32), candidates, *presorted
        )
        train_left_mask = x.T[feature] <= threshold[:, None]
        score_left_mask = x_score.T[feature] <= threshold[:, None]
        weights = np.concatenate(
            [weights * train_left_mask, weights * ~train_left_mask]
        )
        in_node = np.concatenate(
            [in_node & score_left_mask, in_node & ~score_left_mask]
        )
    return votes / trees


def _find_best_splits(
    weights: np.ndarray, candidates: np.ndarray, *presorted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the candidate feature and threshold that minimize Gini impurity for each node.

    ``presorted`` holds the rows sorted by each feature: row index, value, label, and whether the next value is greater.
    """
    nodes, (sort_idx, sorted_values, labels, next_is_greater) = (
        np.arange(len(weights)),
        presorted,
    )
    counts = weights.take(
        sort_idx[candidates] + nodes[:, None, None] * sort_idx.shape[1]
    )
    left_count = counts.cumsum(axis=2, dtype=np.int32)
    left_positives = (counts * labels[candidates]).cumsum(2, dtype=np.int32)
    right_count = left_count[..., -1:] - left_count
    right_positives = left_positives[..., -1:] - left_positives
    purity = left_positives**2 / np.maximum(
        left_count, 1
    ) + right_positives**2 / np.maximum(right_count, 1)
    # Only impure nodes are split, so every valid split has a positive purity.
    purity *= (left_count > 0) & (right_count > 0) & next_is_greater[candidates]
    best_candidate, split_idx = np.divmod(
        purity.reshape(len(nodes), -1).argmax(axis=1), sort_idx.shape[1]
    )
    feature_values = sorted_values[candidates[nodes, best_candidate]]
    lower = feature_values[nodes, split_idx]
    upper = np.where(
        (counts[nodes, best_candidate] > 0) & (feature_values > lower[:, None]),
        feature_values,
        np.inf,
    ).min(axis=1)
    return candidates[nodes, best_candidate], np.minimum(
        (lower + upper) / 2, np.nextafter(upper, lower)
    )
