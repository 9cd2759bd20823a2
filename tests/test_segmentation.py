"""Segmentation jobs checked against NumPy on the same feature rows.

k-means has no unique answer, so a fit is accepted when every label is the
nearest centre, every centre is its members' mean, and the total cost is
within 5% of the best of ten independent NumPy restarts.
"""

from __future__ import annotations

import numpy as np
import pytest

from flightlens import jobs
from flightlens.plans.features import MODEL_FEATURES
from flightlens.plans.airline_tables import AirlineTables


def lloyd(points: np.ndarray, k: int, rng: np.random.Generator, iters: int = 300) -> float:
    """Cost of one k-means++ seeded Lloyd run."""
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d = np.min(((points[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        if d.sum() == 0:
            centres.append(points[rng.integers(len(points))])
        else:
            centres.append(points[rng.choice(len(points), p=d / d.sum())])
    c = np.array(centres, dtype=float)
    for _ in range(iters):
        lab = np.argmin(((points[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([points[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return float(np.min(((points[:, None, :] - c[None]) ** 2).sum(-1), axis=1).sum())


def best_of_ten(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(7)
    return min(lloyd(points, k, rng) for _ in range(10))


@pytest.fixture(scope="module")
def treated(spark, sf001):
    return AirlineTables.from_folder(spark, sf001).customer_features_treated.cache()


@pytest.fixture(scope="module")
def points(treated):
    pdf = treated.select(*MODEL_FEATURES).toPandas().dropna()
    return pdf.to_numpy(dtype=float)


def check_fit(x: np.ndarray, labels: np.ndarray, k: int, best: float):
    centres = np.array([x[labels == j].mean(0) for j in range(k)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (np.argmin(d, axis=1) == labels).all()
    assert list(map(tuple, centres)) == sorted(map(tuple, centres))
    assert d.min(axis=1).sum() <= 1.05 * best + 1e-9


def test_kmeans_customer_segments(spark, sf001, points):
    out = jobs.kmeans_customer_segments(spark, sf001).toPandas()
    assert out.prediction.isna().sum() == out[MODEL_FEATURES].isna().any(axis=1).sum()
    ok = out.dropna()
    check_fit(ok[MODEL_FEATURES].to_numpy(float), ok.prediction.to_numpy(int), 3, best_of_ten(points, 3))


def test_kmeans_segment_profile(spark, sf001, points):
    prof = jobs.kmeans_segment_profile(spark, sf001).toPandas().sort_values("prediction")
    assert prof.n_customers.sum() == len(points)
    means = prof[["avg_seg_tvl_p1y", "avg_lh_seg_tvl_p1y", "avg_rev_tvl_p1y", "avg_age_now"]].to_numpy()
    labels = np.argmin(((points[:, None, :] - means[None]) ** 2).sum(-1), axis=1)
    assert np.bincount(labels, minlength=3).tolist() == prof.n_customers.tolist()


def test_kmeans_k_sweep(spark, sf001, points):
    sweep = {r.k: r.cost for r in jobs.kmeans_k_sweep(spark, sf001).collect()}
    assert sorted(sweep) == list(range(2, 9))
    for k, cost in sweep.items():
        assert cost <= 1.05 * best_of_ten(points, k) + 1e-9


def test_pca_project(spark, sf001, points, treated):
    cov = np.cov(points, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    out = jobs.pca_project(spark, sf001).toPandas()
    feats = treated.select("cust_id", *MODEL_FEATURES).toPandas()
    assert len(out) == len(feats)
    got = np.array([list(v) for v in out.pca_features.dropna()])
    expected = feats[MODEL_FEATURES].dropna().to_numpy(float) @ top
    assert np.allclose(np.sort(got, axis=0), np.sort(expected, axis=0), rtol=1e-6, atol=1e-6)


def test_pca_kmeans(spark, sf001):
    out = jobs.pca_kmeans_customer_segments(spark, sf001).toPandas().dropna()
    x = np.array([list(v) for v in out.pca_features])
    check_fit(x, out.prediction.to_numpy(int), 3, best_of_ten(x, 3))
