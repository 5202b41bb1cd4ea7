"""Tests for response curve search: resource usage and agreement with least squares."""

import tracemalloc

import numpy as np
import pytest

from tillhouse.learning import response_curves
from tillhouse.learning.response_curves import (
    CURVE_INDICES,
    SWEEPS,
    LocalCurveSearch,
    estimate_channel_effects,
)

DAYS, CHANNELS = 900, 3


def generate_market_data():
    rng = np.random.default_rng(3)
    spend = rng.exponential(100, (DAYS, CHANNELS)) * rng.integers(
        0, 2, (DAYS, CHANNELS)
    )
    revenue = 900 + spend.sum(axis=1) + rng.normal(0, 9, DAYS)
    return np.arange(DAYS), revenue, rng.random(DAYS) < 0.05, spend


def test_curve_scoring_does_not_copy_response_matrix():
    memory_peaks = []

    class MemoryTracedSearch(LocalCurveSearch):
        def best(self, score_fn):
            tracemalloc.start()
            try:
                return super().best(score_fn)
            finally:
                memory_peaks.append(tracemalloc.get_traced_memory()[1])
                tracemalloc.stop()

    estimate_channel_effects(*generate_market_data(), MemoryTracedSearch)
    assert max(memory_peaks) < np.empty((DAYS, len(CURVE_INDICES))).nbytes / 2


def test_controls_are_factorized_once_per_sweep(monkeypatch):
    shapes = []

    def record_shapes(factorize):
        def wrapper(matrix, *args, **kwargs):
            shapes.append(matrix.shape)
            return factorize(matrix, *args, **kwargs)

        return wrapper

    for name in ("svd", "pinv", "lstsq", "qr"):
        monkeypatch.setattr(np.linalg, name, record_shapes(getattr(np.linalg, name)))
    estimate_channel_effects(*generate_market_data())
    # The model is fitted twice: once with holdout weeks and once on all days.
    assert (
        sum(n_rows == DAYS and n_cols > CHANNELS for n_rows, n_cols in shapes)
        == 2 * SWEEPS
    )


@pytest.mark.parametrize("days", [3, 40, DAYS])
def test_scores_match_least_squares_including_near_collinear_candidates(days):
    rng = np.random.default_rng(days)
    controls = rng.random((days, 4))
    other_channel = rng.random((days, 1))
    revenue = rng.random(days)
    media = np.hstack(
        [other_channel, other_channel, 0 * other_channel, controls[:, :1]]
    )
    candidates = other_channel + rng.random((days, 5)) * [1, 0.1, 1e-3, 1e-6, 0]
    scale = rng.random((days, 1)) * (np.arange(days)[:, None] % 5 > 0)

    design = scale * np.hstack([controls, other_channel])
    targets = scale * np.c_[candidates, revenue]
    residuals = targets - design @ np.linalg.lstsq(design, targets)[0]
    expected = (
        residuals[:, -1]
        @ residuals[:, :-1]
        / (np.linalg.norm(residuals[:, :-1], axis=0) + 1e-6)
    )

    basis = np.empty((days, 0))
    for columns in (controls, media):
        basis = response_curves._extend_basis(basis, scale * columns)
    scores = response_curves._score_candidates(basis, revenue, scale, candidates)
    assert scores == pytest.approx(expected, rel=1e-7, abs=1e-8)
    assert scores[-1] == 0
