"""Marketing mix model that regresses one market's daily revenue on its channel spend.

Revenue is modelled as a piecewise linear trend, weekly and yearly seasonality, a promotion lift,
and one term per channel. Spend is transformed by geometric adstock and then saturates as
``adstock / (adstock + half_saturation)``. Each channel has its own decay and half-saturation point.

This module is pickled by value so that it can run on the executors.
"""

import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECAYS = np.arange(20) / 20
# Adstock at which a channel reaches half of its maximum effect, in multiples of its mean spend.
HALF_SATURATION_POINTS = 2.0 ** np.arange(-2, 6.5, 0.5)
# Flat indices into the grid of (decay, half-saturation point) pairs.
CURVE_INDICES = np.arange(len(DECAYS) * len(HALF_SATURATION_POINTS))

DAYS_PER_KNOT = 240
HOLD_OUT_EVERY_WEEKS = 5
SWEEPS = 4

# Residuals beyond this many robust standard deviations are down-weighted, as in the Huber loss.
OUTLIER_THRESHOLD = 3

# Relative tolerances: a norm below the first is rounding error, and a sum of squares below the
# second is imprecise.
ROUNDING, FAINT_SHARE = 1e-13, 1e-4

# Maps curve indices to a channel's responses, with shape (days, curves).
ResponseFn = Callable[[Sequence[int]], np.ndarray]
# Maps responses, and optionally their precomputed squares, to one score per curve.
ScoreFn = Callable[..., np.ndarray]


class Effect(NamedTuple):
    """The model's estimates for one channel."""

    carry_over: float
    half_effect_spend: float
    attributed_revenue: float
    standard_error: float
    growth: float
    held_out_r_squared: float | None


class CurveSearch(Protocol):
    """Interface for a grid search over one channel's candidate curves."""

    def response(self, curve: int) -> np.ndarray:
        """Return the channel's response on each trading day for the given curve."""

    def best(self, score_fn: ScoreFn) -> int:
        """Return the index of the highest-scoring curve, taking the first on ties."""


class LocalCurveSearch:
    """In-memory search that precomputes all responses, for fitting a market in a single task."""

    def __init__(self, response_fn: ResponseFn) -> None:
        self._responses = response_fn(CURVE_INDICES)
        self._squared = np.square(self._responses)

    def response(self, curve: int) -> np.ndarray:
        """Return the precomputed response for the given curve."""
        return self._responses[:, curve]

    def best(self, score_fn: ScoreFn) -> int:
        """Score all curves in one batch and return the index of the best."""
        return int(score_fn(self._responses, self._squared).argmax())


def _responses(
    days: np.ndarray,
    traded: np.ndarray,
    spend: np.ndarray,
    mean: float,
    curves: Sequence[int],
) -> np.ndarray:
    """Return one channel's responses for the given curves, with shape (trading days, curves)."""
    decay_indices, saturation_indices = np.divmod(curves, len(HALF_SATURATION_POINTS))
    adstock = np.outer(spend, 1 - DECAYS)
    decay_factors = DECAYS ** np.diff(days)[:, None]
    for previous, current, factor in zip(adstock, adstock[1:], decay_factors):
        current += previous * factor
    # Keep each curve's days contiguous in memory, since the fit reads one curve at a time.
    adstock = adstock[traded].clip(min=0).T.copy()
    responses = np.empty((len(decay_indices), adstock.shape[1]))
    for response, decay_idx, half_saturation in zip(
        responses, decay_indices, mean * HALF_SATURATION_POINTS[saturation_indices]
    ):
        np.divide(
            adstock[decay_idx], adstock[decay_idx] + half_saturation, out=response
        )
    return responses.T


def _build_control_matrix(days: np.ndarray, on_promotion: np.ndarray) -> np.ndarray:
    """Build the trend, seasonality and promotion controls.

    The trend is indexed by trading day, so outlier dates do not distort it.
    """
    time = np.linspace(0, 1, len(days))
    knots = np.linspace(0, 1, len(days) // DAYS_PER_KNOT + 1, endpoint=False)
    phases = [
        harmonic * 2 * np.pi * days / 365.25 for harmonic in (1, 2) if len(days) > 365
    ]
    weekdays = [days % 7 == weekday for weekday in range(6)]
    calendar_terms = [
        *weekdays,
        *map(np.sin, phases),
        *map(np.cos, phases),
        on_promotion,
    ]
    trend = [np.ones(len(days)), *[(time - knot).clip(min=0) for knot in knots]]
    return np.column_stack(
        [*trend, *calendar_terms, *[term * time for term in calendar_terms]]
    )


def _compute_residuals(basis: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values - basis @ (basis.T @ values)


def _extend_basis(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Extend an orthonormal ``basis`` to span ``columns``, up to rounding error."""
    # Orthogonalise twice to remove the basis components left by rounding in the first pass.
    residuals = _compute_residuals(basis, _compute_residuals(basis, columns))
    directions, singular_values, _ = np.linalg.svd(residuals, full_matrices=False)
    return np.hstack(
        [basis, directions[:, singular_values > ROUNDING * np.linalg.norm(columns)]]
    )


def _score_candidates(
    known: np.ndarray,
    revenue: np.ndarray,
    scale: np.ndarray,
    candidates: np.ndarray,
    squared: np.ndarray | None = None,
) -> np.ndarray:
    """Score how well each candidate column explains revenue, controlling for the basis ``known``.

    Candidate residual norms are derived from cross-products to avoid computing daily residuals.
    """
    target = scale[:, 0] * revenue
    target_residuals = _compute_residuals(known, target)
    cross_products = (scale * np.column_stack([known, target_residuals])).T @ candidates
    total_ss = scale[:, 0] ** 2 @ (
        np.square(candidates) if squared is None else squared
    )
    residual_ss = total_ss - np.square(cross_products[:-1]).sum(axis=0)
    dot_products = cross_products[-1]
    # The subtraction suffers catastrophic cancellation for tiny residuals, so recompute those.
    imprecise = residual_ss < FAINT_SHARE * total_ss
    residuals = _compute_residuals(known, scale * candidates[:, imprecise])
    residual_ss[imprecise], dot_products[imprecise] = (
        np.square(residuals).sum(axis=0),
        target_residuals @ residuals,
    )
    scores = dot_products / (np.sqrt(residual_ss) + 1e-6)
    # Zero out negligible scores so they tie, since rounding depends on how curves are partitioned.
    return scores * (np.abs(scores) > 1e-9 * np.linalg.norm(target))


def _fit_nonnegative_weights(media: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Fit least squares, dropping the most negative channel until all weights are non-negative."""
    weights = np.zeros(media.shape[1])
    active = list(range(media.shape[1]))
    while active:
        solution = np.linalg.lstsq(media[:, active], revenue, rcond=1e-9)[0]
        if solution.min() >= 0:
            weights[active] = solution
            break
        active.pop(int(solution.argmin()))
    return weights


def _fit(
    searches: list[CurveSearch],
    controls: np.ndarray,
    revenue: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model on the days in ``train_mask`` by coordinate descent.

    Each step selects one channel's best curve while holding the other curves fixed. Returns the
    per-channel curves, weights and standard errors, and the residuals for all days.
    """
    curves = [len(HALF_SATURATION_POINTS) // 2] * len(searches)
    sample_weights = train_mask.astype(float)

    def build_media_matrix(exclude: int | None = None) -> np.ndarray:
        columns = [
            s.response(curves[i]) * (i != exclude) for i, s in enumerate(searches)
        ]
        return np.column_stack(columns)

    for _ in range(SWEEPS):
        scale = np.sqrt(sample_weights)[:, None]
        basis = _extend_basis(np.empty((len(revenue), 0)), scale * controls)
        for channel, search in enumerate(searches):
            fixed_basis = _extend_basis(
                basis, scale * build_media_matrix(exclude=channel)
            )
            curves[channel] = search.best(
                partial(_score_candidates, fixed_basis, revenue, scale)
            )
        residualised = _compute_residuals(
            basis, scale * np.column_stack([build_media_matrix(), revenue])
        )
        # With too few days, a channel's response is collinear with the controls.
        identifiable = residualised[:, :-1] * (
            np.linalg.norm(residualised[:, :-1], axis=0) > 1e-6
        )
        weights = _fit_nonnegative_weights(identifiable, residualised[:, -1])
        organic = revenue - build_media_matrix() @ weights
        projection = (scale * basis).T
        residuals = organic - controls @ (
            np.linalg.pinv(projection @ controls) @ (projection @ organic)
        )
        huber_delta = (
            OUTLIER_THRESHOLD * 1.4826 * np.median(np.abs(residuals[train_mask])) + 1e-9
        )
        sample_weights = (
            train_mask * huber_delta / np.maximum(np.abs(residuals), huber_delta)
        )

    degrees_of_freedom = max(train_mask.sum() - controls.shape[1] - len(curves), 1)
    residual_variance = np.sum((scale[:, 0] * residuals) ** 2) / degrees_of_freedom
    variances = (
        residual_variance * np.linalg.pinv(identifiable.T @ identifiable).diagonal()
    )
    return curves, weights, np.sqrt(variances.clip(min=0)), residuals


def estimate_channel_effects(
    days: np.ndarray,
    revenue: np.ndarray,
    on_promotion: np.ndarray,
    spend: np.ndarray,
    search_factory: Callable[[ResponseFn], CurveSearch] = LocalCurveSearch,
) -> list[Effect]:
    """Estimate the effect of each column of ``spend``. Rows must be in ascending day order.

    Days with NaN revenue are excluded from the fit, but their spend still carries over.
    """
    traded = ~np.isnan(revenue)
    if not traded.any():
        return [Effect(0, 0, 0, 0, 0, None)] * spend.shape[1]
    means = np.maximum(spend[traded].mean(axis=0), 1.0)
    channels = zip(spend.T, means)
    searches = [
        search_factory(partial(_responses, days, traded, *channel))
        for channel in channels
    ]
    days, revenue = days[traded], revenue[traded]
    controls = _build_control_matrix(days, on_promotion[traded])

    held_out = days // 7 % HOLD_OUT_EVERY_WEEKS == 0
    r_squared = None
    if held_out.any() and not held_out.all() and (variance := revenue[held_out].var()):
        residuals = _fit(searches, controls, revenue, ~held_out)[3][held_out]
        r_squared = 1 - np.mean(residuals**2) / variance

    effects = []
    fitted = _fit(searches, controls, revenue, np.ones(len(days), bool))[:3]
    for search, mean, curve, weight, std_error in zip(searches, means, *fitted):
        decay_idx, saturation_idx = divmod(curve, len(HALF_SATURATION_POINTS))
        response = search.response(curve)
        # To first order, scaling spend by 1 + e raises each day's response r by e * r * (1 - r).
        growth = weight * response @ (1 - response)
        estimates = weight * response.sum(), std_error * response.sum(), growth
        effects.append(
            Effect(
                DECAYS[decay_idx],
                HALF_SATURATION_POINTS[saturation_idx] * mean,
                *estimates,
                r_squared,
            )
        )
    return effects


def estimate_market_effects(
    pdf: pd.DataFrame, search_factory: Callable[[ResponseFn], CurveSearch]
) -> pd.DataFrame:
    """Estimate channel effects from a market's daily amounts. A null ``channel`` marks revenue."""
    days = np.unique(pdf.day)
    sales = pdf[pdf.channel.isna()].set_index("day").reindex(days)
    spend = pdf.dropna(subset="channel").pivot(
        index="day", columns="channel", values="amount"
    )
    if spend.columns.empty:
        return pd.DataFrame()
    series = sales.amount.to_numpy(), sales.on_promotion.eq(True).to_numpy()
    effects = estimate_channel_effects(
        days, *series, spend.reindex(days).fillna(0).to_numpy(), search_factory
    )
    return pd.DataFrame(effects).assign(
        market_id=pdf.market_id[0], channel=spend.columns
    )
