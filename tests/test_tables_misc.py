import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.plans import cells as CS
from tabulon.plans import flowers as FL
from tabulon.sources.tables import CELL_FEATURES, SPEND_COLUMNS
from tests.helpers import duck_rows


def test_flowers_text_sets_aside_wrong_width(spark):
    folder = tempfile.mkdtemp(prefix="flowers-text-")
    # Made-up flower records: one good, one short, one too long, one with a missing measurement.
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("8.8,1.1,9.3,4.4, Amberleaf\n8.1,1.7,duskwort\n9.9,1.3,8.2,4.6,corvine,extra\n8.5,,9.1,4.2,corvine\n")
    clean, aside = FL.split_flowers(FL.read_flowers_text(spark, folder))
    assert [tuple(r) for r in clean.collect()] == [(8.8, 1.1, 9.3, 4.4, "amberleaf")]
    assert sorted(r.reason for r in aside.collect()) == ["missing measurement", "not five fields", "not five fields"]


def test_species_network_accuracy(spark, sf001):
    fit = FL.fit_species_network(spark, sf001)
    n = FL.complete_flowers(spark, sf001).count()
    assert 0.3 * n <= fit.test_rows <= 0.5 * n
    assert fit.accuracy >= 0.85


def test_cell_reduce_matches_numpy(spark, sf001):
    red = CS.reduce_scans(CS.scans(spark, sf001))
    pdf = CS.scans(spark, sf001).toPandas().sort_values("row_no")
    x = pdf[CELL_FEATURES].to_numpy(float)
    s = x.std(axis=0, ddof=1)
    z = np.where(s > 0, x / np.where(s > 0, s, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1][:4]
    got = red.projected.toPandas().sort_values("row_no")
    for j, idx in enumerate(order):
        v = CS.normalise_sign(list(vecs[:, idx]))
        assert np.allclose(np.abs(np.dot(v, red.loadings[j])), 1.0, atol=1e-8)
        assert np.allclose(red.loadings[j], v, atol=1e-6)
        assert np.allclose(got[f"pc{j + 1}"].to_numpy(), z @ np.array(v), rtol=1e-6, atol=1e-6)
    lo = np.array(red.loadings)
    assert np.allclose(lo @ lo.T, np.eye(4), atol=1e-8)
    assert len(red.explained_variance) == 4


def test_scans_text_header_check(spark):
    folder = tempfile.mkdtemp(prefix="scans-text-")
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write(",".join(CELL_FEATURES) + "\n" + ",".join(["0"] + ["1.5"] * 30) + "\n")
    with pytest.raises(ValueError):
        CS.read_scans_text(spark, f"{folder}/part.csv")
