"""Test meta-models for held-out accuracy and data leakage, and test primary model scoring."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tickerloom.models.per_series import fit_predict_forest
from tickerloom.streaming.predictions import stream_meta_scoring

KEYS = ["universe_id", "ticker", "date"]


def test_single_tree_forest_matches_recursive_reference():
    def predict_recursive(x, y, weights, value, depth):
        def gini_impurity(threshold):
            sides = (weights * (x <= threshold), weights * (x > threshold))
            return sum(side @ y * (1 - side @ y / side.sum()) for side in sides)

        unique_values = np.unique(x[weights > 0])
        if depth == 0 or len(unique_values) == 1 or len(set(y[weights > 0])) == 1:
            return weights @ y / weights.sum()
        threshold = min((unique_values[1:] + unique_values[:-1]) / 2, key=gini_impurity)
        return predict_recursive(
            x, y, weights * ((x <= threshold) == (value <= threshold)), value, depth - 1
        )

    grid = np.arange(-1, 13, 0.25)
    for seed, depth in enumerate([1, 2, 3, 30] * 3):
        rng = np.random.default_rng(100 + seed)
        x, y = rng.integers(12, size=40).astype(float), rng.integers(2, size=40)
        bootstrap = np.random.default_rng(seed).multinomial(40, np.full(40, 1 / 40))
        x_train, x_test = (
            np.column_stack([np.zeros(len(values)), values]) for values in (x, grid)
        )
        predictions = fit_predict_forest(
            x_train, y, x_test, trees=1, seed=seed, max_depth=depth, tried=1
        )
        np.testing.assert_allclose(
            predictions,
            [predict_recursive(x, y, bootstrap, value, depth) for value in grid],
        )


def make_onnx_sigmoid_model() -> bytes:
    """Build a synthetic ONNX model, in protobuf wire format, that applies a sigmoid to every feature."""

    def encode(field_number: int, *parts: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(b"".join(parts))]) + b"".join(parts)

    float_type = encode(2, encode(1, b"\x08\x01"))
    node = encode(1, encode(1, b"x"), encode(2, b"p"), encode(4, b"Sigmoid"))
    graph = encode(
        7,
        node,
        encode(2, b"g"),
        encode(11, encode(1, b"x"), float_type),
        encode(12, encode(1, b"p"), float_type),
    )
    return b"\x08\x08" + graph + encode(8, b"\x10\x0d")
