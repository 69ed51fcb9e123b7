"""Metrics: golden cases, laws, bucketing independence and DuckDB reference queries."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from heplens.operators import metrics
from heplens.operators.ranking import running_totals, value_buckets, with_value_buckets
from heplens.plans import metrics_jobs as mj
from heplens.sources.tables import read_table
from tests.compare import assert_same

G = metrics.GROUP
SCORED_SCHEMA = "run_name string, stage int, epoch int, split string, batch_id bigint, sample_id string, " \
                "label int, logit double"


def scored_frame(spark, labels, logits, run="r", split="Test"):
    rows = [(run, 1, 0, split, i // 2, f"s{i}", int(y), float(z)) for i, (y, z) in enumerate(zip(labels, logits))]
    return spark.createDataFrame(rows, SCORED_SCHEMA)


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y != 1]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_and_roc_golden(spark):
    df = scored_frame(spark, [0, 1, 0, 1], [0.1, 0.5, 0.5, 0.9])
    assert metrics.roc_auc(df).collect()[0]["auc"] == pytest.approx(0.875)
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in metrics.roc_curve(df).collect())
    assert [(f, t) for _, f, t in pts] == [(0, 0), (0, 0.5), (0.5, 1), (1, 1)]
    assert math.isinf(metrics.roc_curve(df).filter("point = 0").collect()[0]["threshold"])


def test_auc_ties_and_single_class(spark):
    assert metrics.roc_auc(scored_frame(spark, [0, 1, 0, 1], [2.0] * 4)).collect()[0]["auc"] == 0.5
    assert metrics.roc_auc(scored_frame(spark, [1, 1, 1], [0.1, 0.2, 0.3])).collect()[0]["auc"] is None
    assert metrics.roc_curve(scored_frame(spark, [1, 1], [0.1, 0.2])).count() == 0


def test_auc_matches_brute_force_and_negation(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 400)
    # Heavy ties, negative and positive values, zeros, powers of two and infinities.
    logits = np.concatenate([np.round(rng.normal(size=390) * 4) / 4, [0.0, -0.0, 1.0, 2.0, 0.5, -4.0, 1e300,
                                                                      -1e-300, float("inf"), float("-inf")]])
    df = scored_frame(spark, labels, logits)
    got = metrics.roc_auc(df).collect()[0]["auc"]
    assert got == pytest.approx(brute_auc(labels, logits), abs=1e-12)
    neg = metrics.roc_auc(df.withColumn("logit", -F.col("logit"))).collect()[0]["auc"]
    assert neg == pytest.approx(1 - got, abs=1e-12)


def test_roc_curve_matches_unbucketed_rule(spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 300)
    logits = np.round(rng.normal(size=300) * 3) / 8
    got = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"])
                 for r in metrics.roc_curve(scored_frame(spark, labels, logits)).collect())
    distinct = sorted(set(logits), reverse=True)
    P, N = labels.sum(), len(labels) - labels.sum()
    pts = []
    for v in distinct:
        tps = sum(1 for y, z in zip(labels, logits) if z >= v and y == 1)
        fps = sum(1 for y, z in zip(labels, logits) if z >= v and y != 1)
        pts.append((v, fps, tps))
    kept = [pts[0]]
    for i in range(1, len(pts) - 1):
        step_prev = (pts[i][1] - pts[i - 1][1], pts[i][2] - pts[i - 1][2])
        step_next = (pts[i + 1][1] - pts[i][1], pts[i + 1][2] - pts[i][2])
        if step_prev != step_next:
            kept.append(pts[i])
    kept.append(pts[-1])
    want = [(0, float("inf"), 0.0, 0.0)] + [(i + 1, v, f / N, t / P) for i, (v, f, t) in enumerate(kept)]
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1] and a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_value_buckets_are_monotone(spark):
    values = [float("-inf"), -1e308, -3.0, -2.0000000000000004, -2.0, -1.9999999999999998, -1.0, -0.5, -5e-324,
              0.0, 5e-324, 1e-300, 0.25, 0.9999999999999999, 1.0, 1.0000000000000002, 1.5, 2.0, 3.0, 4.0, 8.0,
              1023.9999, 1024.0, 1e308, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["b"] for r in df.select("v", value_buckets("v", "b")).orderBy("v").collect()]
    assert got == sorted(got)


def test_running_totals_match_single_window(spark):
    rng = np.random.default_rng(9)
    rows = [(f"g{g}", float(v), int(c)) for g, v, c in zip(rng.integers(0, 3, 500), np.round(rng.normal(size=500), 1),
                                                         rng.integers(1, 5, 500))]
    df = spark.createDataFrame(rows, "g string, v double, c long").groupBy("g", "v").agg(F.sum("c").alias("c"))
    got = {(r["g"], r["v"]): r["c_below"]
           for r in running_totals(with_value_buckets(df, "v"), ["g"], ["v"], ["c"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted((v, c) for (gg, v), c in [((r["g"], r["v"]), r["c"]) for r in df.collect()] if gg == g)
        acc = 0
        for v, c in vals:
            want[(g, v)] = acc
            acc += c
    assert got == want


def test_auc_independent_of_partitioning(spark, sf0001):
    rows = read_table(spark, sf0001, "logit_rows")
    a = {tuple(r[:4]): r["auc"] for r in metrics.roc_auc(metrics.scored_rows(rows)).collect()}
    b = {tuple(r[:4]): r["auc"] for r in metrics.roc_auc(metrics.scored_rows(rows.repartition(13))).collect()}
    assert a == b


@pytest.mark.parametrize("name,key", [
    ("ROC_AUC", G), ("ROC_CURVE", G + ["point"]), ("BCE_LOSS_PER_ROW", G + ["sample_id"]), ("MEAN_LOSS", G),
    ("CONFUSION_AT_ZERO", G), ("DUPLICATE_PREDICTION_AUDIT", G + ["attempt"]),
    ("EPOCH_DURATIONS", G + ["attempt"]), ("PREDICT_CLASS", G + ["sample_id"]),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, name, key, folder, sf001):
    data = sf001.replace("sf0.01", folder)
    job = getattr(mj, name.lower() + "_job")
    assert assert_same(job(spark, data), getattr(mj, name + "_SQL"), data, key) > 0


def test_predict_class_golden(spark):
    df = scored_frame(spark, [1, 0, 1], [2.0, 0.0, -1.0]).withColumn("scores", F.lit(None))
    out = {r["sample_id"]: (r["predicted"], r["correct"]) for r in metrics.predict_class(df).collect()}
    assert out == {"s0": (1, True), "s1": (0, True), "s2": (0, False)}
    arr = spark.createDataFrame([([1.0, 3.0, 3.0],)], "a array<double>")
    from heplens.functions.columns import argmax_first
    assert arr.select(argmax_first("a")).collect()[0][0] == 1


def test_bce_golden(spark):
    from heplens.functions.columns import bce_with_logits
    rows = [(0.0, 1), (2.0, 1), (2.0, 0), (1000.0, 0), (-1000.0, 0)]
    df = spark.createDataFrame(rows, "z double, y int")
    got = [r[0] for r in df.select(bce_with_logits("z", "y")).collect()]
    assert got == pytest.approx([0.693147, 0.126928, 2.126928, 1000, 0], abs=1e-6)


def test_approximate_metrics_within_bounds(spark, sf001):
    scored = metrics.scored_rows(read_table(spark, sf001, "logit_rows")).persist()
    exact = {tuple(r[:4]): (r["auc"], r["n"]) for r in metrics.roc_auc(scored).collect()}
    approx = {tuple(r[:4]): r["auc_approx"] for r in metrics.approx_auc_binned(scored).collect()}
    assert set(approx) == {k for k, (a, _) in exact.items() if a is not None}
    for k, a in approx.items():
        auc, n = exact[k]
        assert abs(a - auc) <= (0.005 if n >= 1000 else 0.02)
    groups = {}
    for r in scored.select(*G, "label", "logit").collect():
        groups.setdefault(tuple(r[:5]), []).append(r["logit"])
    for r in metrics.approx_logit_quantiles(scored).collect():
        vals = sorted(groups[tuple(r[:5])])
        n = len(vals)
        for p, col in [(1, "q01"), (25, "q25"), (50, "q50"), (75, "q75"), (99, "q99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            target = p / 100 * n
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    scored.unpersist()


def test_approx_distinct_within_five_percent(spark, sf001):
    rows = read_table(spark, sf001, "logit_rows")
    exact = {r["run_name"]: (r["d"], r["n"]) for r in rows.groupBy("run_name").agg(
        F.countDistinct("split", "sample_id").alias("d"), F.count("*").alias("n")).collect()}
    for r in metrics.approx_distinct_samples(rows).collect():
        d, n = exact[r["run_name"]]
        assert abs(r["approx_samples"] - d) <= 0.05 * d and r["exact_rows"] == n


def brute_roc(labels, scores):
    """ROC points by the thinning rule, straight from the definition."""
    P = sum(1 for y in labels if y == 1)
    N = len(labels) - P
    vals = sorted(set(scores), reverse=True)
    cnt = {v: [0, 0] for v in vals}
    for y, z in zip(labels, scores):
        cnt[z][0 if y == 1 else 1] += 1
    pts, tp, fp = [], 0, 0
    for i, v in enumerate(vals):
        tp += cnt[v][0]
        fp += cnt[v][1]
        if i == 0 or i == len(vals) - 1 or cnt[v] != cnt[vals[i + 1]]:
            pts.append((v, fp / N, tp / P))
    return [(0, math.inf, 0.0, 0.0)] + [(k + 1, v, f, t) for k, (v, f, t) in enumerate(pts)]


@pytest.mark.parametrize("case", ["one_score_per_bucket", "top_equals_neighbour", "random_ties"])
def test_roc_curve_across_bucket_boundaries(spark, case):
    rng = np.random.default_rng(11)
    if case == "one_score_per_bucket":
        # Powers of two put every score in a bucket of its own, so most drops straddle buckets.
        labels = [1 if i % 2 == 0 else 0 for i in range(60)] + [0] * 60
        scores = [2.0 ** (i - 30) for i in range(60)] + [-(2.0 ** (i - 30)) for i in range(60)]
    elif case == "top_equals_neighbour":
        labels = [1] * 200 + [0] * 50
        scores = [1.0 + i * 0.001 for i in range(200)] + [-1.0 - i * 0.5 for i in range(50)]
    else:
        choices = [0.0, 1.0, -1.0]
        scores = [float(choices[i % 3]) if i % 4 == 0 else float(rng.normal(0, 5)) if i % 4 == 1
                  else float(rng.uniform(-1e-3, 1e-3)) if i % 4 == 2 else float(1e6 * rng.random())
                  for i in range(2000)]
        labels = [int(v) for v in rng.integers(0, 2, 2000)]
    got = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"])
                 for r in metrics.roc_curve(scored_frame(spark, labels, scores)).collect())
    want = brute_roc(labels, scores)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1] and a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_lower_median_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 400)]:
        # Timestamp-sized values that differ by little, with repeats.
        vals = [int(1_700_000_000_000_000 + v) for v in rng.integers(0, 50_000, n)]
        vals += vals[: n // 3]
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["median"] for r in metrics.lower_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        want[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want


def test_binned_auc_holds_with_extreme_and_infinite_logits(spark):
    rng = np.random.default_rng(8)
    rows = []
    for name, scale, ends in (("usual", 1.0, []), ("extreme", 1.0, [1e9, -1e9] * 40), ("narrow", 1e-6, []),
                              ("infinite", 1.0, [float("inf"), float("-inf")] * 3), ("tied", 0.0, [])):
        label = (rng.random(4000) < 0.2).astype(int)
        logit = 5 + scale * (rng.standard_normal(4000) + label)
        logit[:len(ends)] = ends
        rows += [(name, 1, 0, "Test", int(y), float(x)) for y, x in zip(label, logit)]
    scored = spark.createDataFrame(rows, "run_name string, stage int, epoch int, split string, label int, logit double")
    exact = {r.run_name: r.auc for r in metrics.roc_auc(scored).collect()}
    approx = {r.run_name: r.auc_approx for r in metrics.approx_auc_binned(scored).collect()}
    assert set(approx) == set(exact) and all(abs(approx[k] - exact[k]) <= 0.005 for k in exact)


def test_audit_deals_rows_by_sample_to_enough_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(metrics, "AUDITED_ROWS", 1000)
    rows = read_table(spark, sf001, "logit_rows")
    plan = metrics.duplicate_prediction_audit(rows)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)
    assert str(rows.count() // 1000 + 1) in dealt and len(dealt) == 2
