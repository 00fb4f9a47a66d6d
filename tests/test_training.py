"""Trained models have no fixed output; check them against brute force and their laws."""

import threading
import time

import numpy as np
import pytest
from textsift.plans import features


def test_logistic_objective_is_minimal(spark, sf001):
    """Each fit's objective is within 1e-5 of a Newton-method optimum computed in NumPy."""
    path = features.regularization_path(spark, sf001).orderBy("reg_param").collect()
    rows = features.corpus_feature_table(spark, sf001).where("split = 'train'").select("features", "label").collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    sd = X.std(axis=0, ddof=1)
    keep = sd > 0
    Z = np.hstack([np.ones((len(y), 1)), X[:, keep] / sd[keep]])

    def optimum(reg):
        th = np.zeros(Z.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-(Z @ th)))
            g = Z.T @ (p - y) / len(y)
            g[1:] += reg * th[1:]
            H = (Z.T * (p * (1 - p))) @ Z / len(y)
            H[1:, 1:] += reg * np.eye(Z.shape[1] - 1)
            step = np.linalg.solve(H, g)
            th -= step
            if np.max(np.abs(step)) < 1e-12:
                break
        m = Z @ th
        return np.mean(np.logaddexp(0, m) - y * m) + reg / 2 * np.sum(th[1:] ** 2)

    objectives = []
    for r in path:
        b = np.array(r.coefficients)
        m = r.intercept + X @ b
        recomputed = np.mean(np.logaddexp(0, m) - y * m) + r.reg_param / 2 * np.sum((sd * b) ** 2)
        assert r.objective == pytest.approx(recomputed, rel=1e-9)
        assert r.objective <= optimum(r.reg_param) * (1 + 1e-5)
        objectives.append(r.objective)
    assert objectives == sorted(objectives)
