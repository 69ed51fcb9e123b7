"""Run bookkeeping inputs: launcher submissions, tracker logs and saved run state.

These tables are append-only records of what launchers and trainers wrote.
Replays, requeues and crashes leave repeated or conflicting rows; the
functions here reduce them to one clean row per key with a fixed rule, so
writing the same input again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.sources.tables import write_table

# Trainer scripts: (path pattern, argument count, preset of the model-ready tensors, two stages).
TRAINERS = [
    (r"(^|/)coat_perl/trainer\.py$", 5, "pad128_rot60", False),
    (r"(^|/)effswin/trainer\.py$", 8, "resize224_rot20", True),
    (r"(^|/)effswin/trainer128\.py$", 8, "pad128_rot20", True),
]
# Dataset of a trainer, from the first folder of its path.
DATASET_PREFIXES = {"ML_Tau/": "tau", "ML_Top/": "top"}

INT_PATTERN = r"^[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CONFIG_COLUMNS = ["run_name", "stage", "dataset", "preset", "epochs", "lr", "weight_decay", "batch_size",
                  "submit_id", "n_submissions"]


def argv_tokens(col: str = "argv"):
    """White-space tokens of a trimmed argument string."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def _token(i: int):
    return F.try_element_at(F.col("_tok"), F.lit(i))


def _as_int(i: int):
    t = _token(i)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def _as_float(i: int):
    t = _token(i)
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("double"))


def classify_submissions(submissions: DataFrame) -> DataFrame:
    """Parse every distinct submission; ``reason`` is null for valid ones."""
    subs = submissions.dropDuplicates(["submit_id"]).withColumn("_tok", argv_tokens())
    n_args = F.lit(None).cast("int")
    preset = F.lit(None).cast("string")
    two_stage = F.lit(None).cast("boolean")
    for pattern, count, name, staged in TRAINERS:
        hit = F.col("trainer").rlike(pattern)
        n_args = F.when(hit, F.lit(count)).otherwise(n_args)
        preset = F.when(hit, F.lit(name)).otherwise(preset)
        two_stage = F.when(hit, F.lit(staged)).otherwise(two_stage)
    dataset = F.lit(None).cast("string")
    for prefix, name in DATASET_PREFIXES.items():
        dataset = F.when(F.col("trainer").startswith(prefix), F.lit(name)).otherwise(dataset)
    parsed = (subs.withColumn("_n_args", n_args).withColumn("preset", preset)
              .withColumn("_two_stage", two_stage).withColumn("dataset", dataset)
              .withColumn("run_name", _token(4))
              .withColumn("epochs", _as_int(1)).withColumn("lr", _as_float(2))
              .withColumn("weight_decay", _as_float(3)).withColumn("batch_size", _as_int(5))
              .withColumn("epochs2", _as_int(6)).withColumn("lr2", _as_float(7))
              .withColumn("weight_decay2", _as_float(8)))
    numbers_ok = (F.col("epochs").isNotNull() & F.col("lr").isNotNull() & F.col("weight_decay").isNotNull()
                  & F.col("batch_size").isNotNull()
                  & (~F.col("_two_stage") | (F.col("epochs2").isNotNull() & F.col("lr2").isNotNull()
                                             & F.col("weight_decay2").isNotNull())))
    reason = (F.when(F.col("_n_args").isNull() | F.col("dataset").isNull(), F.lit("unknown_trainer"))
              .when(F.size("_tok") != F.col("_n_args"), F.lit("token_count"))
              .when(~numbers_ok, F.lit("bad_number")))
    return parsed.withColumn("reason", reason).drop("_tok", "_n_args")


def parse_run_configs(submissions: DataFrame) -> DataFrame:
    """One configuration row per run and stage from the earliest valid submission.

    Later valid submissions of a run (requeues, resubmits) change nothing;
    ``n_submissions`` counts them all.
    """
    valid = classify_submissions(submissions).filter(F.col("reason").isNull())
    first = valid.groupBy("run_name").agg(
        F.min(F.struct("submitted_at", "submit_id", "dataset", "preset", "_two_stage", "epochs", "lr",
                       "weight_decay", "batch_size", "epochs2", "lr2", "weight_decay2")).alias("c"),
        F.count("*").alias("n_submissions"))
    stage1 = first.select("run_name", F.lit(1).alias("stage"), "c.dataset", "c.preset", "c.epochs", "c.lr",
                          "c.weight_decay", "c.batch_size", "c.submit_id", "n_submissions")
    stage2 = first.filter(F.col("c._two_stage")).select(
        "run_name", F.lit(2).alias("stage"), "c.dataset", "c.preset", F.col("c.epochs2").alias("epochs"),
        F.col("c.lr2").alias("lr"), F.col("c.weight_decay2").alias("weight_decay"), "c.batch_size",
        "c.submit_id", "n_submissions")
    return stage1.unionByName(stage2).select(*CONFIG_COLUMNS)


def invalid_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions that cannot configure a run, with the reason."""
    return (classify_submissions(submissions).filter(F.col("reason").isNotNull())
            .select("submit_id", "script", "trainer", "argv", "queue", "submitted_at", "reason"))


def write_run_configs(submissions: DataFrame, configs_path: str, quarantine_path: str) -> DataFrame:
    """Store configurations and the quarantined submissions; returns the stored configurations."""
    write_table(invalid_submissions(submissions), quarantine_path)
    return write_table(parse_run_configs(submissions), configs_path).select(*CONFIG_COLUMNS)


def submission_history(submissions: DataFrame) -> DataFrame:
    """Launch counts, preemptible share, time span and wall limit per run name."""
    subs = submissions.distinct().withColumn("_tok", argv_tokens())
    named = subs.filter(F.size("_tok") >= 4).withColumn("run_name", _token(4))
    return named.groupBy("run_name").agg(
        F.count("*").alias("n_submissions"),
        F.sum((F.col("queue") == "preempt").cast("long")).alias("n_preempt"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
        F.max("wall_hours").alias("max_wall_hours"))


def run_stage(col_stage: str = "current_stage"):
    """Stage of a saved state row: single-stage runs store null, meaning stage 1."""
    return F.coalesce(F.col(col_stage), F.lit(1))


def latest_run_state(run_state: DataFrame) -> DataFrame:
    """The last save of every run; ties on save time go to the greatest (stage, epoch)."""
    rows = run_state.distinct().withColumn("stage", run_stage())
    latest = rows.groupBy("run_name").agg(
        F.max(F.struct("written_at", "stage", "present_epoch", "run_id", "present_lr", "present_wd",
                       "total_epochs", "is_new")).alias("s"),
        F.count("*").alias("n_saves"))
    return latest.select("run_name", "s.run_id", "s.stage", F.col("s.present_epoch").alias("next_epoch"),
                         F.col("s.present_lr").alias("next_lr"), F.col("s.present_wd").alias("weight_decay"),
                         "s.total_epochs", "s.is_new", "s.written_at", "n_saves")


EPOCH_METRIC_COLUMNS = ["run_name", "run_id", "stage", "epoch", "train_auc", "val_auc", "train_loss",
                        "val_loss", "logged_at", "n_records"]


def clean_epoch_metrics(epoch_log: DataFrame) -> DataFrame:
    """One tracker record per run, stage and epoch: the latest logged one wins."""
    rows = epoch_log.distinct()
    best = rows.groupBy("run_name", "stage", "epoch").agg(
        F.max(F.struct("logged_at", "run_id", "train_auc", "val_auc", "train_loss", "val_loss")).alias("r"),
        F.count("*").alias("n_records"))
    return best.select("run_name", "r.run_id", "stage", "epoch", "r.train_auc", "r.val_auc", "r.train_loss",
                       "r.val_loss", "r.logged_at", "n_records")


def log_epoch_metrics(epoch_log: DataFrame, path: str) -> DataFrame:
    """Store clean epoch metrics partitioned by run and stage; a rewrite of the same input changes nothing."""
    return write_table(clean_epoch_metrics(epoch_log), path, ["run_name", "stage"]).select(*EPOCH_METRIC_COLUMNS)


STEP_COLUMNS = ["run_name", "stage", "epoch", "split", "step", "loss", "logged_at"]
STEP_KEY = ["run_name", "stage", "epoch", "split", "step"]


def clean_step_losses(loss_steps: DataFrame) -> DataFrame:
    """One loss per run, stage, epoch, split and step.

    The latest logged row wins; among rows logged at the same time the
    smaller loss wins, NaN counting as greater than any number.  The rule
    is a maximum over a total order, so it can merge partial results in any
    order (the streaming ingest relies on this).
    """
    rank = F.when(F.isnan("loss"), F.lit(None)).otherwise(-F.col("loss"))
    best = (loss_steps.withColumn("_rank", rank)
            .groupBy(*STEP_KEY).agg(F.max(F.struct("logged_at", "_rank", "loss")).alias("r")))
    return best.select(*STEP_KEY, "r.loss", "r.logged_at")


def log_step_losses(loss_steps: DataFrame, path: str) -> DataFrame:
    """Store clean step losses partitioned by run; a rewrite of the same input changes nothing."""
    return write_table(clean_step_losses(loss_steps), path, ["run_name"]).select(*STEP_COLUMNS)
