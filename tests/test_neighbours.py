import numpy as np
import pytest

from tabulon.operators import neighbours as N
from tabulon.plans import cells


def brute_force(keys, points, k):
    rows = set()
    for i, key in enumerate(keys):
        gaps = sum((points[i, j] - points[:, j]) ** 2 for j in range(points.shape[1]))
        order = [j for j in np.lexsort((keys, gaps)) if keys[j] != key][:k]
        rows |= {(int(key), r + 1, int(keys[j]), float(np.sqrt(gaps[j]))) for r, j in enumerate(order)}
    return rows


def made_up_points(kind: str) -> np.ndarray:
    rng = np.random.default_rng(2)
    if kind == "few":
        return rng.normal(size=(4, 2))
    if kind == "crowded spots":
        return np.concatenate([np.zeros((300, 2)), rng.integers(0, 6, (900, 2)), rng.normal(size=(40, 2)) * 50]).astype(float)
    return np.concatenate([rng.standard_t(2, (1500, 4)) * [1, 3, 9, 0.1], rng.normal(size=(500, 4)) * 0.01])


@pytest.mark.parametrize("kind", ["few", "crowded spots", "long tails"])
def test_neighbours_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(N, "REGION_ROWS", 40)
    points = made_up_points(kind)
    keys = np.random.default_rng(3).permutation(len(points)) * 3
    names = [f"c{j}" for j in range(points.shape[1])]
    rows = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(keys, points, strict=True)], ["id", *names])
    got = {tuple(r) for r in N.nearest_rows(rows, "id", names, 5).collect()}
    assert got == brute_force(keys, points, 5)


def test_regions_hold_what_a_bound_reaches():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(5000, 3))
    regions = N.Regions(points[:1000], 5000)
    home = regions.of(points)
    assert regions.depth >= 4 and np.bincount(home).max() < 1000
    at, node = regions.within(points[:50], np.full(50, 0.09))
    reached = set(zip(at.tolist(), node.tolist(), strict=True))
    assert len(reached) == len(at) < 50 * (1 << regions.depth) / 2
    close = ((points[:50, None] - points[None]) ** 2).sum(-1) <= 0.09
    assert {(i, int(home[j])) for i, j in zip(*np.nonzero(close), strict=True)} <= reached


def test_similar_scans(spark, sf001):
    scans = cells.cell_reduce(spark, sf001).toPandas()
    want = brute_force(scans.row_no.to_numpy(), scans[["pc1", "pc2", "pc3", "pc4"]].to_numpy(), 5)
    got = cells.cell_similar_scans(spark, sf001).collect()
    assert {tuple(r) for r in got} == want
