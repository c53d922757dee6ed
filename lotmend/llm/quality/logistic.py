"""A calibrated logistic classifier for one view, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KNOT_QUANTILES = (0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98)
_MAX_NEWTON_STEPS = 50
_NUM_FOLDS = 4
_RIDGE_PENALTY = 1.0
_CALIBRATION_RIDGE_PENALTY = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LinearModel:
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        ridge: float,
        warm_start: LinearModel | None = None,
    ) -> LinearModel:
        """Fit a ridge logistic regression using Newton's method with backtracking line search."""
        design = np.column_stack([features, np.ones(len(features))])
        signs = np.where(labels, 1.0, -1.0)

        def loss(coef: np.ndarray) -> float:
            return (
                np.logaddexp(0, -signs * (design @ coef)).sum()
                + ridge * (coef @ coef) / 2
            )

        coef = (
            np.append(warm_start.weights, warm_start.bias)
            if warm_start
            else np.zeros(design.shape[1])
        )
        for _ in range(_MAX_NEWTON_STEPS):
            probs = sigmoid(design @ coef)
            gradient = (probs - labels) @ design + ridge * coef
            weighted = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted.T @ weighted + ridge * np.eye(len(coef)), gradient
            )
            if gradient @ step < 1e-3:
                break
            current_loss = loss(coef)
            while loss(coef - step) > current_loss:
                step /= 2
            coef -= step
        return cls(coef[:-1], float(coef[-1]))


@dataclass(frozen=True)
class ViewClassifier:
    """Classifier for one view. Each statistic is modelled as a linear spline, flat at both ends."""

    knots: tuple[np.ndarray, ...]
    margin: LinearModel
    calibration: LinearModel

    def log_odds(self, view: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds that each row is high quality."""
        return self.calibration(
            self.margin(_expand_piecewise_linear(view, self.knots))[:, None]
        )

    @classmethod
    def fit(
        cls,
        view: np.ndarray,
        labels: np.ndarray,
        num_statistics: int,
        num_labelled: int,
    ) -> tuple[ViewClassifier, np.ndarray]:
        """Fit on all rows and calibrate on the first ``num_labelled``, which have human labels.

        Calibration uses Platt scaling of out-of-fold margins. Returns the classifier and the
        calibrated out-of-fold log-odds of the human-labelled rows.
        """
        knots = tuple(
            np.unique(np.quantile(column, _KNOT_QUANTILES))
            for column in view.T[:num_statistics]
        )
        features = _expand_piecewise_linear(view, knots)
        margin = LinearModel.fit(features, labels, _RIDGE_PENALTY)
        held_out_margins = np.zeros((num_labelled, 1))
        for fold in range(_NUM_FOLDS):
            test_idx = np.arange(fold, num_labelled, _NUM_FOLDS)
            train_idx = np.delete(np.arange(len(view)), test_idx)
            fold_model = LinearModel.fit(
                features[train_idx], labels[train_idx], _RIDGE_PENALTY, margin
            )
            held_out_margins[test_idx, 0] = fold_model(features[test_idx])
        calibration = fit_calibration(held_out_margins, labels[:num_labelled])
        return cls(knots, margin, calibration), calibration(held_out_margins)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit a linear map from columns of held-out scores to calibrated log-odds."""
    return LinearModel.fit(scores, labels, _CALIBRATION_RIDGE_PENALTY)


def _expand_piecewise_linear(
    view: np.ndarray, knots: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Expand each statistic into one ramp feature per interval between adjacent knots.

    Wider intervals get a larger scale, so the ridge penalty shrinks them less.
    """
    ramps = []
    for column, column_knots in zip(view.T, knots):
        widths = np.diff(column_knots)
        unit_ramps = np.clip((column[:, None] - column_knots[:-1]) / widths, 0, 1)
        ramps.append(unit_ramps * 3 * np.sqrt(widths / widths.sum()))
    return np.column_stack([*ramps, view[:, len(knots) :]])
