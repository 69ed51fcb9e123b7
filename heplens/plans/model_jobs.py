"""Model jobs: checkpoint scoring and evaluation, pooled classifiers, feature extraction, training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heplens.operators import images, models
from heplens.operators import runs as ops
from heplens.plans import image_jobs, run_jobs, training
from heplens.session import work_path
from heplens.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.channel_mean_features(image_jobs.accepted(spark, data_dir))


def score_from_checkpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of every test sample under each configured run's latest restorable checkpoint."""
    cfg = run_jobs.configs(spark, data_dir)
    snaps = read_table(spark, data_dir, "param_snapshots")
    model_table = models.latest_ok_checkpoints(cfg, ops.checkpoint_integrity(snaps), snaps)
    return models.score_from_checkpoint(_features(spark, data_dir), model_table)


def checkpoint_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC and loss of each run's latest restorable checkpoint."""
    return models.checkpoint_evaluation(score_from_checkpoint_job(spark, data_dir))


def fit_pooled_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on Tau channel means, fit on Train, logits for Test."""
    feats = _features(spark, data_dir).filter(F.col("dataset") == "Tau")
    return models.fit_pooled_classifier(feats)


def adamw_full_batch_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two exact full-batch AdamW steps of a linear model on Tau training channel means."""
    train = _features(spark, data_dir).filter((F.col("dataset") == "Tau") & (F.col("split") == "Train"))
    return models.adamw_full_batch_steps(spark, train, 2, 1e-3, 0.05)


def extract_token_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token matrix of a fixed patch-mean network (25 x 25 patches, 16 dims) for every sample."""
    tensors = images.tensors_from_rasters(image_jobs.accepted(spark, data_dir))
    return models.extract_token_features(tensors, models.PatchMeanNetwork(25, 16, 0), 16)


def score_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image scored by the same network at three input sizes, in one scan."""
    nets = [models.ImageModel(name, models.WaveNetwork, reads) for name, reads in (
        ("net125", "original"), ("net128", "pad128"), ("net224", "resize224"))]
    return models.score_batches(image_jobs.accepted(spark, data_dir), nets)


def _saved_states(spark: SparkSession, data_dir: str, configs: DataFrame) -> dict[str, training.RunState]:
    """The state every interrupted run goes on from: the pass after its newest complete checkpoint.

    Runs without one start anew.  Saved states carry no plateau counters, so the best AUC and the bad epochs come from
    replaying the logged epochs up to the checkpoint.  The saved rate holds where the checkpoint is that of the saved
    state; an older checkpoint takes the rate that the replay gives.
    """
    plan = run_jobs.resume_plan(spark, data_dir).filter((F.col("status") == "resume") & F.col("ckpt_stage").isNotNull())
    rates = configs.select("run_name", F.col("stage").alias("ckpt_stage"), F.col("lr").alias("_lr"),
                           F.col("weight_decay").alias("_wd"))
    replayed = (run_jobs.plateaus(spark, data_dir).join(plan.select("run_name", "ckpt_stage", "ckpt_epoch"), "run_name")
                .filter((F.col("stage") == F.col("ckpt_stage")) & (F.col("epoch") <= F.col("ckpt_epoch")))
                .groupBy("run_name").agg(F.max_by(F.struct("best", "bad_epochs", "next_lr"), "epoch").alias("r")))
    same = F.col("stage") == F.col("ckpt_stage")
    newest = same & (F.col("ckpt_epoch") + 1 == F.col("next_epoch"))
    saved = plan.join(rates, ["run_name", "ckpt_stage"]).join(replayed, "run_name", "left").select(
        "run_name", F.col("ckpt_stage").alias("stage"), (F.col("ckpt_epoch") + 1).alias("next_epoch"),
        F.when(newest, F.col("lr")).otherwise(F.coalesce("r.next_lr", "_lr")).alias("lr"),
        F.when(same, F.col("weight_decay")).otherwise(F.col("_wd")).alias("weight_decay"),
        F.coalesce("r.best", F.lit(float("-inf"))).alias("best"), F.coalesce("r.bad_epochs", F.lit(0)).alias("bad"))
    snapshots = read_table(spark, data_dir, "param_snapshots")
    return training.states_from_tables(saved, ops.restore_checkpoint(plan, snapshots).join(
        saved.select("run_name"), "run_name"))


def _unfinished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations of the runs that are new or interrupted."""
    finished = run_jobs.resume_plan(spark, data_dir).filter(F.col("status") == "finished").select("run_name")
    return run_jobs.configs(spark, data_dir).join(finished, "run_name", "left_anti")


def train_classifier_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every unfinished run to its last configured epoch, interrupted ones from their saved state."""
    cfg = _unfinished(spark, data_dir)
    return training.train_runs(spark, image_jobs.accepted(spark, data_dir), cfg, work_path(spark, "train"),
                               _saved_states(spark, data_dir, cfg))


def checkpoint_restore_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every unfinished run, then prove that its last checkpoint gives back the logits it had."""
    cfg, samples, store = _unfinished(spark, data_dir), image_jobs.accepted(spark, data_dir), work_path(spark, "roundtrip")
    training.train_runs(spark, samples, cfg, store, _saved_states(spark, data_dir, cfg), keep_logits=True)
    return training.restored_logits(spark, samples, cfg, store)


def resume_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only the interrupted runs to their end, each from its saved state and checkpoint."""
    cfg = run_jobs.configs(spark, data_dir)
    states = _saved_states(spark, data_dir, cfg)
    return training.train_runs(spark, image_jobs.accepted(spark, data_dir),
                               cfg.filter(F.col("run_name").isin(*states)), work_path(spark, "resume"), states)


def fit_staged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-stage runs from new weights: everything first, then only a new embedding."""
    return training.train_runs(spark, image_jobs.accepted(spark, data_dir), _staged(spark, data_dir),
                               work_path(spark, "staged"))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = run_jobs.configs(spark, data_dir)
    return cfg.join(cfg.filter(F.col("stage") == 2).select("run_name"), "run_name", "left_semi")


def fit_with_unfreeze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-stage runs from new weights, then a third stage with everything unfrozen; adds the weights."""
    cfg = _staged(spark, data_dir)
    third = cfg.filter(F.col("stage") == 2).withColumn("stage", F.lit(3))
    store = work_path(spark, "unfreeze")
    passes = training.train_runs(spark, image_jobs.accepted(spark, data_dir), cfg.unionByName(third), store)
    return passes.join(training.weights_by_pass(spark, store), ["run_name", "stage", "epoch"])


def run_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every configured run from new weights on shared scans of the images."""
    return training.train_runs(spark, image_jobs.accepted(spark, data_dir), run_jobs.configs(spark, data_dir),
                               work_path(spark, "sweep"))


def restart_from_epoch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart runs from their best checkpoint as new runs, with a fresh optimizer and a lower rate."""
    best = run_jobs.best_checkpoint_job(spark, data_dir).select("run_name", "stage", "epoch")
    return training.restart_runs(spark, image_jobs.accepted(spark, data_dir), run_jobs.configs(spark, data_dir), best,
                                 read_table(spark, data_dir, "param_snapshots"), work_path(spark, "restart"))
