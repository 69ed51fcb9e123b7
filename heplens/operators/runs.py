"""Run bookkeeping: commits, epoch reports, rankings, plateaus and checkpoints.

A pass (stage s, epoch e) of a run is committed when some saved run state
points past it, i.e. has ``(stage, next_epoch) > (s, e)``.  Only committed
epochs count for rankings and model selection; metrics of uncommitted
passes stay visible but flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heplens.operators import metrics
from heplens.sources.runs import run_stage
from heplens.sources.tables import stage_table

EPOCH_KEY = ["run_name", "stage", "epoch"]


def state_frontier(run_state: DataFrame) -> DataFrame:
    """Per run, the greatest saved (stage, next epoch)."""
    return run_state.groupBy("run_name").agg(
        F.max(F.struct(run_stage().alias("s"), F.col("present_epoch").alias("e"))).alias("_frontier"))


def is_committed(stage: str = "stage", epoch: str = "epoch") -> Column:
    """Committed flag against a joined ``_frontier`` column (false when the run has no state)."""
    s, e = F.col("_frontier.s"), F.col("_frontier.e")
    return F.coalesce((s > F.col(stage)) | ((s == F.col(stage)) & (e > F.col(epoch))), F.lit(False))


def committed_epochs(logit_rows: DataFrame, run_state: DataFrame) -> DataFrame:
    """Every scored pass with its commit status, supersession and row span."""
    keys = EPOCH_KEY + ["attempt"]
    passes = (logit_rows.distinct().groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.min("scored_at").alias("first_scored"),
        F.max("scored_at").alias("last_scored")))
    # One row per attempt, so this window holds a pass's few attempts.
    top = passes.withColumn("_top", F.max("attempt").over(Window.partitionBy(*EPOCH_KEY)))
    return (top.join(state_frontier(run_state), "run_name", "left")
            .select(*keys, is_committed().alias("committed"), (F.col("attempt") < F.col("_top")).alias("superseded"),
                    "n_rows", "first_scored", "last_scored"))


def epoch_report(logit_rows: DataFrame, run_state: DataFrame) -> DataFrame:
    """Train and validation loss and AUC per run, stage and epoch, with commit status.

    AUC and loss both read the scored rows, so the deduplicated rows are
    stored once (only the columns the two metrics need) instead of
    deduplicating the raw rows once per metric.
    """
    scored = stage_table(metrics.scored_rows(logit_rows).select(*metrics.GROUP, "batch_id", "label", "logit"),
                         "scored")
    per_split = metrics.roc_auc(scored).join(metrics.mean_loss(scored).drop("n"), metrics.GROUP, "full")

    def pick(split: str, col: str):
        return F.max(F.when(F.col("split") == split, F.col(col)))

    pivot = per_split.groupBy(*EPOCH_KEY).agg(
        pick("Train", "loss").alias("train_loss"), pick("Train", "auc").alias("train_auc"),
        pick("Test", "loss").alias("val_loss"), pick("Test", "auc").alias("val_auc"),
        pick("Train", "n").alias("n_train"), pick("Test", "n").alias("n_val"))
    epochs = logit_rows.select(*EPOCH_KEY).distinct()
    return (epochs.join(pivot, EPOCH_KEY, "left").join(state_frontier(run_state), "run_name", "left")
            .select(*EPOCH_KEY, "train_loss", "train_auc", "val_loss", "val_auc",
                    F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                    F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"),
                    is_committed().alias("committed")))


def top_k_per_group(df: DataFrame, keys, order, k: int, salts: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Rows are first ranked within ``(group, salt)`` slices, keeping at most
    ``k`` per slice, so the final window sees at most ``k * salts`` rows per
    group however large the group is.  ``order`` must be a total order.
    """
    keys = list(keys)
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salts)
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (local.withColumn(rank_name, F.row_number().over(w2).cast("int"))
            .filter(F.col(rank_name) <= k).drop("_salt", "_r"))


def hardest_samples(logit_rows: DataFrame, run_state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-loss validation samples of each run's latest committed epoch with Test rows.

    Which passes have scored Test rows does not depend on deduplication, so
    the target pass of each run is found from the run, stage and epoch
    columns alone; only that pass's Test rows are then deduplicated and
    scored.
    """
    test_rows = logit_rows.filter(F.col("split") == "Test")
    valid = metrics.latest_attempt_rows(test_rows).filter(F.col("logit").isNotNull() & ~F.isnan("logit"))
    candidates = (valid.select(*EPOCH_KEY).distinct().join(state_frontier(run_state), "run_name")
                  .filter(is_committed()))
    target = candidates.groupBy("run_name").agg(F.max(F.struct("stage", "epoch")).alias("t")).select(
        "run_name", F.col("t.stage").alias("stage"), F.col("t.epoch").alias("epoch"))
    rows = metrics.bce_loss_per_row(metrics.scored_rows(test_rows.join(target, EPOCH_KEY, "left_semi")))
    top = top_k_per_group(rows, ["run_name"], [F.desc("loss"), F.asc("sample_id")], k)
    return top.select("run_name", "stage", "epoch", "rank", "sample_id", "label", "logit", "loss")


def run_leaderboard(report: DataFrame, configs: DataFrame) -> DataFrame:
    """Best committed validation AUC per configured run, ranked within its dataset."""
    good = report.filter(F.col("committed") & F.col("val_auc").isNotNull())
    best = good.groupBy("run_name").agg(
        F.max(F.struct("val_auc", (-F.col("stage")).alias("ns"), (-F.col("epoch")).alias("ne"))).alias("b"),
        F.count("*").alias("epochs"))
    datasets = configs.filter(F.col("stage") == 1).select("run_name", "dataset")
    ranked = best.join(datasets, "run_name").select(
        "run_name", "dataset", F.col("b.val_auc").alias("best_val_auc"),
        (-F.col("b.ns")).cast("int").alias("best_stage"), (-F.col("b.ne")).cast("int").alias("best_epoch"),
        "epochs")
    w = Window.partitionBy("dataset").orderBy(F.desc("best_val_auc"))
    return ranked.withColumn("rank", F.rank().over(w).cast("int"))


def sweep_comparison(leaderboard: DataFrame, configs: DataFrame) -> DataFrame:
    """Best validation AUC aggregated over runs that share a hyperparameter setting."""
    setting = ["dataset", "preset", "lr", "weight_decay", "batch_size"]
    stage1 = configs.filter(F.col("stage") == 1).select("run_name", *setting)
    joined = leaderboard.select("run_name", "best_val_auc").join(stage1, "run_name")
    return joined.groupBy(*setting).agg(
        F.count("*").alias("n_runs"), F.avg("best_val_auc").alias("mean_best_auc"),
        F.max("best_val_auc").alias("max_best_auc"),
        F.min_by("run_name", F.struct((-F.col("best_val_auc")).alias("a"), F.col("run_name").alias("r")))
        .alias("best_run"))


PLATEAU_THRESHOLDS = {"pad128_rot60": 1e-4}
DEFAULT_PLATEAU_THRESHOLD = 1e-3

_PLATEAU_RECORD = T.StructType([
    T.StructField("epoch", T.IntegerType()), T.StructField("val_auc", T.DoubleType()),
    T.StructField("lr", T.DoubleType()), T.StructField("best", T.DoubleType()),
    T.StructField("bad_epochs", T.IntegerType()), T.StructField("reduced", T.BooleanType()),
    T.StructField("next_lr", T.DoubleType()),
])


def plateau_threshold(preset_col: str = "preset") -> Column:
    expr = F.lit(DEFAULT_PLATEAU_THRESHOLD)
    for preset, value in PLATEAU_THRESHOLDS.items():
        expr = F.when(F.col(preset_col) == preset, F.lit(value)).otherwise(expr)
    return expr


def detect_plateaus(clean_epochs: DataFrame, configs: DataFrame, patience: int = 3, factor: float = 0.5,
                    eps: float = 1e-8) -> DataFrame:
    """Replay the reduce-on-plateau rule (mode max, relative threshold) over each run's history.

    A run stage's history is one row per logged epoch, so folding it in one
    array is bounded by the configured epoch count.  Per epoch: better when
    ``val_auc > best * (1 + threshold)``; otherwise one more bad epoch; after
    more than ``patience`` bad epochs the rate is multiplied by ``factor``
    (unless the change is at most ``eps``) and the count restarts.
    """
    cfg = configs.select("run_name", "stage", F.col("lr").alias("_lr0"), plateau_threshold().alias("_thr"))
    hist = (clean_epochs.join(cfg, ["run_name", "stage"])
            .groupBy("run_name", "stage", "_lr0", "_thr")
            .agg(F.array_sort(F.collect_list(F.struct("epoch", "val_auc"))).alias("_h")))

    def step(acc, x):
        better = x["val_auc"].isNotNull() & (x["val_auc"] > acc["best"] * (F.col("_thr") + 1.0))
        best = F.when(better, x["val_auc"]).otherwise(acc["best"])
        bad0 = F.when(better, F.lit(0)).otherwise(acc["bad"] + 1)
        reduced = bad0 > patience
        halved = acc["lr"] * factor
        next_lr = F.when(reduced & ((acc["lr"] - halved) > eps), halved).otherwise(acc["lr"])
        bad = F.when(reduced, F.lit(0)).otherwise(bad0)
        rec = F.struct(x["epoch"].alias("epoch"), x["val_auc"].alias("val_auc"), acc["lr"].alias("lr"),
                       best.alias("best"), bad.alias("bad_epochs"), reduced.alias("reduced"),
                       next_lr.alias("next_lr"))
        return F.struct(best.alias("best"), bad.alias("bad"), next_lr.alias("lr"),
                        F.concat(acc["out"], F.array(rec)).alias("out"))

    init = F.struct(F.lit(float("-inf")).alias("best"), F.lit(0).alias("bad"), F.col("_lr0").alias("lr"),
                    F.array().cast(T.ArrayType(_PLATEAU_RECORD)).alias("out"))
    folded = hist.select("run_name", "stage", F.aggregate("_h", init, step).alias("_f"))
    return (folded.select("run_name", "stage", F.explode("_f.out").alias("r"))
            .select("run_name", "stage", "r.epoch", "r.val_auc", "r.lr", "r.best", "r.bad_epochs", "r.reduced",
                    "r.next_lr"))


def lr_audit(run_state: DataFrame, plateaus: DataFrame, tol: float = 1e-12) -> DataFrame:
    """Saved learning rates that differ from what the plateau rule yields."""
    saves = (run_state.distinct().filter(F.col("present_epoch") > 0)
             .withColumn("stage", run_stage()).withColumn("epoch", F.col("present_epoch") - 1)
             .groupBy(*EPOCH_KEY).agg(F.max_by("present_lr", F.struct("written_at", "present_lr")).alias("saved_lr")))
    return (saves.join(plateaus.select(*EPOCH_KEY, F.col("next_lr").alias("rule_lr")), EPOCH_KEY)
            .withColumn("matches", F.abs(F.col("saved_lr") - F.col("rule_lr")) <= tol))


def _product(col: str) -> Column:
    return F.aggregate(F.col(col), F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def checkpoint_integrity(snapshots: DataFrame) -> DataFrame:
    """Restorability of every saved checkpoint: missing or repeated params, bad shapes, NaN weights."""
    n = _product("shape")
    shape_error = ((F.size("weights") != n) | (F.size("moment1") != n) | (F.size("moment2") != n)).cast("long")
    nan = F.size(F.filter("weights", lambda v: F.isnan(v))).cast("long")
    per_param = (snapshots.withColumn("_shape_err", shape_error).withColumn("_nan", nan)
                 .groupBy(*EPOCH_KEY, "param").agg(
                     F.count("*").alias("_rows"), F.sum("_shape_err").alias("_se"), F.sum("_nan").alias("_nn"),
                     F.max("steps").alias("_steps"), F.max("saved_at").alias("_saved")))
    run_params = (snapshots.select("run_name", "param").distinct()
                  .groupBy("run_name").agg(F.collect_list("param").alias("_all")))
    ckpt = per_param.groupBy(*EPOCH_KEY).agg(
        F.sum("_rows").alias("n_params"), F.collect_list("param").alias("_have"),
        F.collect_list(F.when(F.col("_rows") > 1, F.col("param"))).alias("_rep"),
        F.sum("_se").alias("shape_errors"), F.sum("_nn").alias("nan_values"),
        F.max("_steps").alias("steps"), F.max("_saved").alias("saved_at"))
    out = (ckpt.join(run_params, "run_name")
           .withColumn("missing", F.array_sort(F.array_except("_all", "_have")))
           .withColumn("repeated", F.array_sort("_rep")))
    ok = (F.size("missing") == 0) & (F.size("repeated") == 0) & (F.col("shape_errors") == 0) & (F.col("nan_values") == 0)
    return out.select(*EPOCH_KEY, "n_params", "missing", "repeated", "shape_errors", "nan_values", ok.alias("ok"),
                      "steps", "saved_at")


def best_checkpoint(clean_epochs: DataFrame, integrity: DataFrame) -> DataFrame:
    """Per run, the restorable checkpoint with the best logged validation AUC (earliest on ties)."""
    cands = (clean_epochs.filter(F.col("val_auc").isNotNull()).select(*EPOCH_KEY, "val_auc")
             .join(integrity.filter("ok").select(*EPOCH_KEY, "steps", "saved_at"), EPOCH_KEY))
    best = cands.groupBy("run_name").agg(F.max(F.struct(
        "val_auc", (-F.col("stage")).alias("ns"), (-F.col("epoch")).alias("ne"), "steps", "saved_at")).alias("b"))
    return best.select("run_name", (-F.col("b.ns")).cast("int").alias("stage"),
                       (-F.col("b.ne")).cast("int").alias("epoch"), "b.val_auc", "b.steps", "b.saved_at")


def resume_plan(configs: DataFrame, latest: DataFrame, integrity: DataFrame) -> DataFrame:
    """Start, resume or skip each configured run, and the checkpoint a resume continues from."""
    cfg = configs.groupBy("run_name").agg(
        F.max("stage").alias("_last_stage"),
        F.max_by("epochs", "stage").alias("_last_epochs"),
        F.max(F.when(F.col("stage") == 1, F.col("lr"))).alias("_lr1"),
        F.max(F.when(F.col("stage") == 1, F.col("weight_decay"))).alias("_wd1"))
    st = latest.select("run_name", F.col("stage").alias("_s"), F.col("next_epoch").alias("_e"),
                       F.col("next_lr").alias("_lr"), F.col("weight_decay").alias("_wd"))
    status = (F.when(F.col("_s").isNull(), F.lit("new"))
              .when((F.col("_s") == F.col("_last_stage")) & (F.col("_e") >= F.col("_last_epochs")), F.lit("finished"))
              .otherwise(F.lit("resume")))
    plan = (cfg.join(st, "run_name", "left")
            .select("run_name", status.alias("status"),
                    F.coalesce("_s", F.lit(1)).cast("int").alias("stage"),
                    F.coalesce("_e", F.lit(0)).cast("int").alias("next_epoch"),
                    F.coalesce("_lr", "_lr1").alias("lr"), F.coalesce("_wd", "_wd1").alias("weight_decay")))
    complete = integrity.filter((F.size("missing") == 0) & (F.size("repeated") == 0) & (F.col("nan_values") == 0))
    ck = complete.select("run_name", F.col("stage").alias("_cs"), F.col("epoch").alias("_ce"))
    before = (plan.filter(F.col("status") != "new").select("run_name", "stage", "next_epoch").join(ck, "run_name")
              .filter((F.col("_cs") < F.col("stage"))
                      | ((F.col("_cs") == F.col("stage")) & (F.col("_ce") < F.col("next_epoch"))))
              .groupBy("run_name").agg(F.max(F.struct("_cs", "_ce")).alias("_ck")))
    return (plan.join(before, "run_name", "left")
            .select("run_name", "status", "stage", "next_epoch", "lr", "weight_decay",
                    F.col("_ck._cs").alias("ckpt_stage"), F.col("_ck._ce").alias("ckpt_epoch")))


def restore_checkpoint(plan: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parameter rows of the checkpoint every resumed run continues from."""
    chosen = plan.filter((F.col("status") == "resume") & F.col("ckpt_stage").isNotNull()).select(
        "run_name", F.col("ckpt_stage").alias("stage"), F.col("ckpt_epoch").alias("epoch"))
    return snapshots.join(chosen, EPOCH_KEY).select(*EPOCH_KEY, "param", "shape", "weights", "moment1", "moment2",
                                                   "steps")


def step_loss_summary(clean_steps: DataFrame) -> DataFrame:
    """Count, last step, missing steps, NaN losses and mean loss per pass and split."""
    nan = F.isnan("loss")
    return (clean_steps.groupBy("run_name", "stage", "epoch", "split").agg(
        F.count("*").alias("n_steps"), F.max("step").alias("max_step"),
        F.sum(nan.cast("long")).alias("n_nan"),
        F.avg(F.when(~nan, F.col("loss"))).alias("mean_loss"),
        F.max("logged_at").alias("last_logged"))
        .withColumn("missing_steps", F.col("max_step") - F.col("n_steps"))
        .select("run_name", "stage", "epoch", "split", "n_steps", "max_step", "missing_steps", "n_nan",
                "mean_loss", "last_logged"))
