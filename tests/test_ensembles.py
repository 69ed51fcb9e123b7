"""Jobs over all runs of a dataset against reference SQL."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from heplens.operators import calibration, ensembles
from heplens.plans import ensemble_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_suspect_labels(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(ensemble_jobs.suspect_labels_job(spark, data_dir), ensemble_jobs.SUSPECT_LABELS_SQL, data_dir,
                       ["dataset", "split", "sample_id", "label"]) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_ensemble_evaluation(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(ensemble_jobs.ensemble_evaluation_job(spark, data_dir), ensemble_jobs.ENSEMBLE_EVALUATION_SQL,
                       data_dir, ["dataset"]) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_leader_significance(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(ensemble_jobs.leader_significance_job(spark, data_dir), ensemble_jobs.LEADER_SIGNIFICANCE_SQL,
                       data_dir, ["run_name"]) > 0


def test_leader_significance_of_ties_and_small_classes(spark):
    def rows(run, dataset, scores):
        return [(dataset, run, "Test", f"s{i}", int(i < 2), float(z)) for i, z in scores.items()]

    table = spark.createDataFrame(
        rows("best", "tau", {0: 3, 1: 2, 2: 1, 3: 0}) + rows("same", "tau", {0: 3, 1: 2, 2: 1, 3: 0})
        + rows("tied", "tau", {0: 1, 1: 1, 2: 1, 3: 1}) + rows("one", "tau", {0: 0, 2: 1})
        + rows("apart", "tau", {7: 1}) + rows("alone", "top", {0: 1}),
        "dataset string, run_name string, split string, sample_id string, label int, logit double")
    got = {r.run_name: tuple(r)[3:] for r in ensembles.leader_significance(table).collect()}
    assert got == {"same": (2, 2, 1.0, 1.0, 0.0, 0.0, None), "tied": (2, 2, 0.5, 1.0, 0.5, 0.0, None),
                   "one": (1, 1, 0.0, 1.0, 1.0, None, None), "apart": (0, 0, None, None, None, None, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_selection_bias(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(ensemble_jobs.selection_bias_job(spark, data_dir), ensemble_jobs.SELECTION_BIAS_SQL, data_dir,
                       ["run_name"]) > 0


def rising_fit(scores):
    """Least-squares rising fit by its min-max formula: the greatest, over starts, of the least mean over ends."""
    values = sorted({z for z, _ in scores})

    def mean(low, high):
        labels = [y for z, y in scores if low <= z <= high]
        return Fraction(sum(labels), len(labels))

    return {z: max(min(mean(a, b) for b in values if b >= z) for a in values if a <= z) for z in values}


def test_calibration_is_the_best_rising_fit(spark):
    rng = np.random.default_rng(3)
    runs = {"example": [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)], "one class": [(0.5, 1), (-1.0, 1)],
            "falling": [(1.0, 1), (2.0, 0)], "infinite": [(float("-inf"), 0), (float("inf"), 1)],
            "noisy": [(float(z), int(rng.random() < 1 / (1 + np.exp(-z)))) for z in rng.normal(0, 2, 150).round(1)]}
    rows = spark.createDataFrame([(run, z, y) for run, scores in runs.items() for z, y in scores],
                                 "run_name string, logit double, label int")
    got = calibration.calibrate_logits(rows.repartition(7)).orderBy("run_name", "block").collect()
    for run, scores in runs.items():
        steps = [r for r in got if r.run_name == run]
        assert [r.block for r in steps] == list(range(len(steps)))
        want = {}
        for z, p in rising_fit(scores).items():
            want.setdefault(p, []).append(z)
        assert [(r.low, r.high, Fraction(r.n_pos, r.n)) for r in steps] == [
            (min(z), max(z), p) for p, z in sorted(want.items())]
        assert sum(r.n for r in steps) == len(scores)
    assert calibration.calibrate_logits(rows.limit(0)).count() == 0


def test_error_by_occupancy_covers_every_row(spark):
    occupancy = [("Tau", f"s{i}", (i // 2) / 10) for i in range(15)] + [("Top", "s1", 0.0)]
    scored = [("r", "tau", "Test", f"s{i}", i % 2, (-1.0) ** (i + 1) if i % 3 else 0.0, float(i)) for i in range(18)]
    rows = spark.createDataFrame(scored, "run_name string, dataset string, split string, sample_id string, label int, "
                                         "logit double, loss double")
    bands = ensembles.occupancy_bands(spark.createDataFrame(occupancy, "dataset string, sample_id string, occupancy double"))
    got = {r.band: r for r in ensembles.error_by_occupancy(rows, bands).collect()}
    place = {s: 10 * r // 15 for r, (_, s) in enumerate(sorted((o, s) for d, s, o in occupancy if d == "Tau"))}
    share = {s: o for d, s, o in occupancy if d == "Tau"}
    for band in {-1, *range(10)}:
        own = [row for row in scored if place.get(row[3], -1) == band]
        assert got[band].n == len(own)
        assert got[band].error_share == pytest.approx(np.mean([(z > 0) != (y == 1) for *_, y, z, _ in own]))
        assert got[band].mean_loss == pytest.approx(np.mean([row[6] for row in own]))
        if band >= 0:
            assert got[band].mean_occupancy == pytest.approx(np.mean([share[row[3]] for row in own]))
    assert got[-1].mean_occupancy is None and got[-1].auc is not None
