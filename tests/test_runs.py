"""Run bookkeeping: config parsing, plateaus, latest state, clean logs, checkpoints and resume plans.

Submissions, states and snapshots below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from heplens.operators import runs as ops
from heplens.sources import runs as src

T0 = dt.datetime(2026, 3, 1)


def at(h):
    return T0 + dt.timedelta(hours=h)


SUB_SCHEMA = "submit_id bigint, script string, trainer string, argv string, queue string, wall_hours int, " \
             "submitted_at timestamp_ntz"


def test_parse_run_configs(spark):
    rows = [
        (1, "a.sh", "ML_Tau/Models/coat_perl/trainer.py", " 100  5e-4 0.05 runA 64 ", "regular", 12, at(1)),
        (2, "a.sh", "ML_Tau/Models/coat_perl/trainer.py", "100 5E-04 0.05 runA 64", "preempt", 24, at(2)),
        (2, "a.sh", "ML_Tau/Models/coat_perl/trainer.py", "100 5E-04 0.05 runA 64", "preempt", 24, at(2)),
        (3, "b.sh", "ML_Top/Models/effswin/trainer128.py", "50 1e-4 0.05 runB 256 50 1E-03 5e-02", "regular", 12, at(3)),
        (4, "c.sh", "ML_Top/Models/effswin/trainer.py", "50 1e-4 0.05 runC", "regular", 12, at(4)),
        (5, "d.sh", "ML_Tau/Models/coat_perl/trainer.py", "1x0 1e-4 0.05 runD 64", "regular", 12, at(5)),
        (6, "e.sh", "ML_Tau/Models/other/trainer.py", "100 1e-4 0.05 runE 64", "regular", 12, at(6)),
        (7, "a.sh", "ML_Tau/Models/coat_perl/trainer.py", "200 0.001 0.01 runA 128", "regular", 12, at(0.5)),
    ]
    subs = spark.createDataFrame(rows, SUB_SCHEMA)
    cfg = {(r["run_name"], r["stage"]): r for r in src.parse_run_configs(subs).collect()}
    assert set(cfg) == {("runA", 1), ("runB", 1), ("runB", 2)}
    a = cfg[("runA", 1)]
    assert (a["epochs"], a["lr"], a["batch_size"], a["submit_id"], a["n_submissions"]) == (200, 0.001, 128, 7, 3)
    b2 = cfg[("runB", 2)]
    assert (b2["dataset"], b2["preset"], b2["epochs"], b2["lr"], b2["weight_decay"]) == ("top", "pad128_rot20", 50,
                                                                                         1e-3, 0.05)
    bad = {r["submit_id"]: r["reason"] for r in src.invalid_submissions(subs).collect()}
    assert bad == {4: "token_count", 5: "bad_number", 6: "unknown_trainer"}
    hist = {r["run_name"]: r for r in src.submission_history(subs).collect()}
    assert hist["runA"]["n_submissions"] == 3 and hist["runA"]["n_preempt"] == 1
    assert hist["runC"]["n_submissions"] == 1 and hist["runA"]["max_wall_hours"] == 24


def configs_frame(spark, rows):
    return spark.createDataFrame(rows, "run_name string, stage int, dataset string, preset string, epochs int, "
                                       "lr double, weight_decay double, batch_size int, submit_id bigint, "
                                       "n_submissions bigint")


def epochs_frame(spark, run, aucs, stage=1):
    return spark.createDataFrame([(run, stage, e, a) for e, a in enumerate(aucs)],
                                 "run_name string, stage int, epoch int, val_auc double")


def test_plateau_golden(spark):
    aucs = [.70, .80, .8005, .80, .79, .80, .80, .81]
    cfg = configs_frame(spark, [("p4", 1, "tau", "pad128_rot60", 100, 1e-3, 0.05, 64, 1, 1),
                                ("p3", 1, "tau", "pad128_rot20", 100, 1e-3, 0.05, 64, 2, 1)])
    hist = epochs_frame(spark, "p4", aucs).unionByName(epochs_frame(spark, "p3", aucs))
    out = {(r["run_name"], r["epoch"]): r for r in ops.detect_plateaus(hist, cfg).collect()}
    assert [e for e in range(8) if out[("p4", e)]["reduced"]] == [6]
    assert [e for e in range(8) if out[("p3", e)]["reduced"]] == [5]
    assert out[("p4", 6)]["lr"] == 1e-3 and out[("p4", 6)]["next_lr"] == 5e-4 and out[("p4", 7)]["lr"] == 5e-4
    assert out[("p4", 6)]["bad_epochs"] == 0 and out[("p4", 5)]["bad_epochs"] == 3


def test_plateau_null_counts_as_not_better(spark):
    cfg = configs_frame(spark, [("n", 1, "tau", "pad128_rot60", 100, 1e-3, 0.05, 64, 1, 1)])
    out = sorted(ops.detect_plateaus(epochs_frame(spark, "n", [0.5, None, None, None, None]), cfg).collect(),
                 key=lambda r: r["epoch"])
    assert [r["reduced"] for r in out] == [False, False, False, False, True]
    assert out[1]["best"] == 0.5


STATE_SCHEMA = "run_name string, run_id string, total_epochs int, present_lr double, present_wd double, " \
               "present_epoch int, is_new int, current_stage int, written_at timestamp_ntz"


def test_latest_state_and_commits(spark):
    rows = [("r", "id", 50, 1e-3, 0.05, 0, 1, 1, at(0)), ("r", "id", 50, 1e-3, 0.05, 50, 0, 1, at(1)),
            ("r", "id", 50, 1e-2, 0.05, 0, 0, 2, at(1)), ("r", "id", 50, 1e-2, 0.05, 3, 0, 2, at(2)),
            ("r", "id", 50, 1e-2, 0.05, 3, 0, 2, at(2)), ("s", "i2", 10, 1e-3, 0.05, 2, 0, None, at(3))]
    state = spark.createDataFrame(rows, STATE_SCHEMA)
    latest = {r["run_name"]: r for r in src.latest_run_state(state).collect()}
    assert (latest["r"]["stage"], latest["r"]["next_epoch"], latest["r"]["n_saves"]) == (2, 3, 4)
    assert latest["s"]["stage"] == 1
    frontier = ops.state_frontier(state)
    passes = spark.createDataFrame([("r", 2, 2), ("r", 2, 3), ("r", 1, 49), ("s", 1, 2), ("t", 1, 0)],
                                   "run_name string, stage int, epoch int")
    flags = {tuple(r[:3]): r["committed"] for r in
             passes.join(frontier, "run_name", "left").select("run_name", "stage", "epoch",
                                                              ops.is_committed().alias("committed")).collect()}
    assert flags == {("r", 2, 2): True, ("r", 2, 3): False, ("r", 1, 49): True, ("s", 1, 2): False,
                     ("t", 1, 0): False}


def test_clean_step_losses_tie_rule(spark, scratch):
    nan = float("nan")
    rows = [("r", 1, 0, "Train", 1, 0.5, at(1)), ("r", 1, 0, "Train", 1, 0.4, at(1)),
            ("r", 1, 0, "Train", 1, 0.9, at(0)), ("r", 1, 0, "Train", 2, nan, at(1)),
            ("r", 1, 0, "Train", 2, 0.7, at(1)), ("r", 1, 0, "Train", 3, nan, at(1)),
            ("r", 1, 0, "Train", 3, nan, at(1))]
    df = spark.createDataFrame(rows, "run_name string, stage int, epoch int, split string, step bigint, "
                                     "loss double, logged_at timestamp_ntz")
    out = {r["step"]: r["loss"] for r in src.clean_step_losses(df).collect()}
    assert out[1] == 0.4 and out[2] == 0.7 and math.isnan(out[3])
    first = sorted(map(str, src.log_step_losses(df, f"{scratch}/steps").collect()))
    again = sorted(map(str, src.log_step_losses(df, f"{scratch}/steps").collect()))
    assert first == again and len(again) == 3


SNAP_SCHEMA = "run_name string, stage int, epoch int, param string, shape array<int>, weights array<double>, " \
              "moment1 array<double>, moment2 array<double>, steps bigint, saved_at timestamp_ntz"


def snap(run, stage, epoch, param, n=2, nan=False, bad_shape=False):
    w = [float("nan") if nan else 0.1] * n
    return (run, stage, epoch, param, [1, n + (1 if bad_shape else 0)], w, [0.0] * n, [0.0] * n, 10 * epoch,
            at(epoch))


def test_checkpoint_integrity_and_resume_plan(spark):
    rows = [snap("r", 1, e, p) for e in range(3) for p in ("a", "b")]
    rows += [snap("r", 2, 0, "a"), snap("r", 2, 0, "b"), snap("r", 2, 1, "a"), snap("r", 2, 2, "a", nan=True),
             snap("r", 2, 2, "b"), snap("r", 2, 3, "a", bad_shape=True), snap("r", 2, 3, "b")]
    snaps = spark.createDataFrame(rows, SNAP_SCHEMA)
    integ = {tuple(r[:3]): r for r in ops.checkpoint_integrity(snaps).collect()}
    assert integ[("r", 2, 1)]["missing"] == ["b"] and not integ[("r", 2, 1)]["ok"]
    assert integ[("r", 2, 2)]["nan_values"] == 2 and not integ[("r", 2, 2)]["ok"]
    assert integ[("r", 2, 3)]["shape_errors"] == 1 and not integ[("r", 2, 3)]["ok"]
    assert integ[("r", 1, 2)]["ok"] and integ[("r", 1, 2)]["n_params"] == 2
    cfg = configs_frame(spark, [("r", 1, "tau", "pad128_rot20", 50, 1e-4, 0.05, 256, 1, 1),
                                ("r", 2, "tau", "pad128_rot20", 50, 1e-3, 0.05, 256, 1, 1),
                                ("n", 1, "tau", "pad128_rot60", 10, 5e-4, 0.01, 64, 2, 1)])
    state = spark.createDataFrame([("r", "id", 50, 1e-3, 0.05, 50, 0, 1, at(1)),
                                   ("r", "id", 50, 1e-3, 0.05, 3, 0, 2, at(2))], STATE_SCHEMA)
    plan = {r["run_name"]: r for r in
            ops.resume_plan(cfg, src.latest_run_state(state), ops.checkpoint_integrity(snaps)).collect()}
    r = plan["r"]
    assert (r["status"], r["stage"], r["next_epoch"], r["ckpt_stage"], r["ckpt_epoch"]) == ("resume", 2, 3, 2, 0)
    n = plan["n"]
    assert (n["status"], n["stage"], n["next_epoch"], n["lr"], n["ckpt_stage"]) == ("new", 1, 0, 5e-4, None)
    restored = ops.restore_checkpoint(ops.resume_plan(cfg, src.latest_run_state(state),
                                                      ops.checkpoint_integrity(snaps)), snaps).collect()
    assert sorted((x["stage"], x["epoch"], x["param"]) for x in restored) == [(2, 0, "a"), (2, 0, "b")]


def test_top_k_is_exact_for_a_hot_group(spark):
    rows = [("hot", f"s{i:05d}", float(i % 97)) for i in range(3000)] + [("cold", "x", 1.0)]
    df = spark.createDataFrame(rows, "run_name string, sample_id string, loss double")
    top = ops.top_k_per_group(df, ["run_name"], [F.desc("loss"), F.asc("sample_id")], 10, salts=16).collect()
    hot = sorted((r["rank"], r["sample_id"]) for r in top if r["run_name"] == "hot")
    want = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))[:10]
    assert [s for _, s in hot] == [r[1] for r in want]
    assert [r["rank"] for r in top if r["run_name"] == "cold"] == [1]


def test_lr_audit(spark):
    cfg = configs_frame(spark, [("p", 1, "tau", "pad128_rot60", 100, 1e-3, 0.05, 64, 1, 1)])
    plateaus = ops.detect_plateaus(epochs_frame(spark, "p", [.7, .7, .7, .7, .7]), cfg)
    state = spark.createDataFrame([("p", "i", 100, 1e-3, 0.05, e + 1, 0, None, at(e)) for e in range(4)]
                                  + [("p", "i", 100, 1e-3, 0.05, 5, 0, None, at(5))], STATE_SCHEMA)
    out = {r["epoch"]: r["matches"] for r in ops.lr_audit(state, plateaus).collect()}
    assert out == {0: True, 1: True, 2: True, 3: True, 4: False}


RUN_SQL_CASES = [
    ("submission_history", ["run_name"]),
    ("latest_run_state", ["run_name"]),
    ("log_step_losses", ["run_name", "stage", "epoch", "split", "step"]),
    ("step_loss_summary", ["run_name", "stage", "epoch", "split"]),
    ("committed_epochs", ["run_name", "stage", "epoch", "attempt"]),
    ("hardest_samples", ["run_name", "rank"]),
    ("epoch_report", ["run_name", "stage", "epoch"]),
    ("log_epoch_metrics", ["run_name", "stage", "epoch"]),
    ("checkpoint_integrity", ["run_name", "stage", "epoch"]),
    ("best_checkpoint", ["run_name"]),
    ("parse_run_configs", ["run_name", "stage"]),
    ("detect_plateaus", ["run_name", "stage", "epoch"]),
    ("lr_audit", ["run_name", "stage", "epoch"]),
    ("resume_plan", ["run_name"]),
    ("restore_checkpoint", ["run_name", "param"]),
    ("run_leaderboard", ["run_name"]),
    ("sweep_comparison", ["dataset", "preset", "lr", "weight_decay", "batch_size"]),
]


@pytest.mark.parametrize("name,key", RUN_SQL_CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_run_jobs_match_reference_sql(spark, request, name, key, folder):
    from heplens.plans import run_jobs
    from tests.compare import assert_same
    data = request.getfixturevalue(folder)
    job = getattr(run_jobs, name + "_job")
    assert assert_same(job(spark, data), getattr(run_jobs, name.upper() + "_SQL"), data, key) > 0
