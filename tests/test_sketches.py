"""AUC from stored summaries against the exact AUC of the pooled rows."""

from __future__ import annotations

import numpy as np

from heplens.operators import metrics, sketches
from heplens.plans import metrics_jobs
from heplens.sources.tables import read_table


def exact_auc(positive, negative):
    if not len(positive) or not len(negative):
        return None
    below = np.searchsorted(np.sort(negative), positive, "left") + np.searchsorted(np.sort(negative), positive, "right")
    return below.sum() / 2 / len(positive) / len(negative)


def check_windows(rows, got, passes=5):
    """Every pass has a window that pools exactly its own epoch and the ones before it."""
    scored = {}
    for r in rows:
        scored.setdefault((r.run_name, r.stage, r.split), {}).setdefault(r.epoch, []).append((r.label, r.logit))
    assert len(got) == sum(map(len, scored.values()))
    for r in got:
        epochs = scored[r.run_name, r.stage, r.split]
        window = [rows for e, rows in epochs.items() if r.epoch - passes < e <= r.epoch]
        pooled = np.array([row for rows in window for row in rows])
        want = exact_auc(pooled[pooled[:, 0] == 1, 1], pooled[pooled[:, 0] != 1, 1])
        assert (r.passes, r.n, r.n_pos) == (len(window), len(pooled), (pooled[:, 0] == 1).sum())
        assert (r.auc_approx is None) == (want is None)
        assert want is None or abs(r.auc_approx - want) < (0.005 if len(pooled) >= 1000 else 0.02)


def test_rolling_auc_of_stored_logits(spark, sf0001):
    rows = metrics.scored_rows(read_table(spark, sf0001, "logit_rows")).collect()
    check_windows(rows, metrics_jobs.rolling_auc_job(spark, sf0001).collect())


def test_large_windows_ties_gaps_and_single_classes(spark):
    rng = np.random.default_rng(8)
    rows = []
    for epoch in (0, 1, 2, 7):  # a gap of epochs without rows
        labels = rng.integers(0, 2, 30_000)
        logits = np.float16(rng.normal(labels * 0.7, 1)).astype(float)  # many ties
        rows += [("r", 1, epoch, "Test", int(y), float(z)) for y, z in zip(labels, logits)]
    rows += [("one", 1, 0, "Test", 1, float("inf")), ("one", 1, 1, "Test", 0, 0.0), ("one", 1, 1, "Test", 1, 0.0)]
    table = spark.createDataFrame(rows, "run_name string, stage int, epoch int, split string, label int, logit double")
    check_windows(table.collect(), sketches.rolling_auc(sketches.summarize_passes(table)).collect())
