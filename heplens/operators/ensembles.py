"""What all runs of a dataset say together: doubtful labels, ensembles, and how far their results can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heplens.functions.columns import bce_with_logits, uniform_draw
from heplens.operators import metrics
from heplens.operators.models import dataset_folder
from heplens.operators.ranking import running_totals, with_value_buckets
from heplens.operators.runs import EPOCH_KEY, is_committed, state_frontier
from heplens.sources.tables import stage_table

SAMPLE = ["dataset", "split", "sample_id", "label"]


def latest_committed_rows(logit_rows: DataFrame, run_state: DataFrame, configs: DataFrame) -> DataFrame:
    """Each configured run's scored rows, per split, of its latest committed pass that has any.

    The passes are found without comparing whole rows; only theirs are then
    deduplicated and scored.  Adds the run's dataset.
    """
    valid = metrics.latest_attempt_rows(logit_rows).filter(F.col("logit").isNotNull() & ~F.isnan("logit"))
    passes = valid.select(*EPOCH_KEY, "split").distinct().join(state_frontier(run_state), "run_name").filter(is_committed())
    target = passes.groupBy("run_name", "split").agg(F.max(F.struct("stage", "epoch")).alias("t")).select(
        "run_name", "split", F.col("t.stage").alias("stage"), F.col("t.epoch").alias("epoch"))
    datasets = configs.filter(F.col("stage") == 1).select("run_name", "dataset")
    rows = metrics.scored_rows(logit_rows.join(target, [*EPOCH_KEY, "split"], "left_semi"))
    return metrics.bce_loss_per_row(rows).join(datasets, "run_name")


def committed_test_rows(logit_rows: DataFrame, run_state: DataFrame, configs: DataFrame) -> DataFrame:
    """Each configured run's scored test rows of all its committed passes, with the run's dataset."""
    tested = metrics.bce_loss_per_row(metrics.scored_rows(logit_rows.filter(F.col("split") == "Test")))
    return (tested.join(state_frontier(run_state), "run_name").filter(is_committed()).drop("_frontier")
            .join(configs.filter(F.col("stage") == 1).select("run_name", "dataset"), "run_name"))


def suspect_labels(rows: DataFrame) -> DataFrame:
    """Per sample, how many runs predict the class it is not labelled with."""
    wrong = ((F.col("logit") > 0) != (F.col("label") == 1)).cast("bigint")
    return (rows.groupBy(*SAMPLE).agg(F.count("*").alias("n_runs"), F.sum(wrong).alias("n_wrong"),
                                      F.avg("loss").alias("mean_loss"), F.avg("logit").alias("mean_logit"))
            .withColumn("wrong_share", F.col("n_wrong") / F.col("n_runs"))
            .select(*SAMPLE, "n_runs", "n_wrong", "wrong_share", "mean_loss", "mean_logit"))


def best_runs(members: DataFrame) -> DataFrame:
    """Per dataset, the number of runs and the one with the greatest AUC over its own rows, if any has one."""
    single = metrics.roc_auc(members, ["dataset", "run_name"])
    order = F.when(F.col("auc").isNotNull(), F.struct((-F.col("auc")).alias("a"), "run_name"))
    return single.groupBy("dataset").agg(F.count("*").alias("n_runs"), F.min_by("run_name", order).alias("best_run"),
                                         F.max("auc").alias("best_run_auc"))


def ensemble_evaluation(rows: DataFrame) -> DataFrame:
    """AUC and loss of the runs' mean test logits, beside the best single run."""
    members = rows.filter(F.col("split") == "Test")
    mean = members.groupBy("dataset", "sample_id", "label").agg(F.avg("logit").alias("logit"))
    auc = metrics.roc_auc(mean, ["dataset"]).select("dataset", F.col("auc").alias("ensemble_auc"))
    loss = mean.groupBy("dataset").agg(F.count("*").alias("n_samples"),
                                       F.avg(bce_with_logits("logit", "label")).alias("ensemble_loss"))
    return (best_runs(members).join(loss, "dataset").join(auc, "dataset", "left")
            .withColumn("gain", F.col("ensemble_auc") - F.col("best_run_auc"))
            .select("dataset", "n_runs", "n_samples", "ensemble_auc", "ensemble_loss", "best_run", "best_run_auc",
                    "gain"))


def _placements(pairs: DataFrame, logit: str, name: str) -> DataFrame:
    """Adds ``name``: the share of the other class that ``logit`` puts on the right side of each sample, ties half."""
    counts = with_value_buckets(metrics.score_counts(pairs, ["run_name"], logit), logit)
    ranked = running_totals(counts, ["run_name"], [logit], ["pos", "neg"])
    below = F.when(F.col("label") == 1, (F.col("neg_below") + F.col("neg") / 2) / F.nullif("n_neg", F.lit(0))).otherwise(
        1 - (F.col("pos_below") + F.col("pos") / 2) / F.nullif("n_pos", F.lit(0)))
    return (pairs.join(ranked.drop("bucket"), ["run_name", logit])
            .withColumn(name, below).drop("pos", "neg", "pos_below", "neg_below"))


def leader_significance(rows: DataFrame) -> DataFrame:
    """How far each run's test AUC lies below that of its dataset's best run, and how surely.

    Both runs scored the same samples, so their AUCs vary together.  The standard error therefore comes from each
    sample's placement among the other class, under one run minus the other.  ``z`` is the difference in standard
    errors.  A run that shares no samples with the leader gets zero counts and nulls.
    """
    members = rows.filter(F.col("split") == "Test")
    leaders = best_runs(members).filter(F.col("best_run").isNotNull()).select("dataset", F.col("best_run").alias("leader"))
    samples = members.groupBy("dataset", "run_name", "sample_id", "label").agg(F.avg("logit").alias("logit")).join(
        leaders, "dataset")
    led = samples.filter(F.col("run_name") == F.col("leader")).select(
        "dataset", "sample_id", "label", F.col("logit").alias("leader_logit"))
    others = samples.filter(F.col("run_name") != F.col("leader"))
    shared = others.join(led, ["dataset", "sample_id", "label"]).select("run_name", "label", "logit", "leader_logit")
    totals = shared.groupBy("run_name").agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                                            F.count_if(F.col("label") != 1).alias("n_neg"))
    pairs = stage_table(shared.join(totals, "run_name"), "paired-scores")
    placed = _placements(_placements(pairs, "logit", "own"), "leader_logit", "led").withColumn(
        "change", F.col("led") - F.col("own"))
    positive, negative = F.col("label") == 1, F.col("label") != 1
    found = placed.groupBy("run_name").agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
        F.avg(F.when(positive, F.col("own"))).alias("auc"), F.avg(F.when(positive, F.col("led"))).alias("leader_auc"),
        F.sqrt(F.var_samp(F.when(positive, F.col("change"))) / F.first("n_pos")
               + F.var_samp(F.when(negative, F.col("change"))) / F.first("n_neg")).alias("std_error"))
    diff = F.col("leader_auc") - F.col("auc")
    return others.select("dataset", "run_name", "leader").distinct().join(found, "run_name", "left").select(
        "dataset", "run_name", "leader", F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).alias("n_neg"), "auc", "leader_auc", diff.alias("diff"), "std_error",
        (diff / F.nullif("std_error", F.lit(0.0))).alias("z"))


def selection_bias(rows: DataFrame, seed: int = 42) -> DataFrame:
    """How much of each run's best AUC is owed to choosing its best pass on the images that measure it.

    The test samples fall into two halves by a reproducible draw.  The best pass on one half is measured on the other,
    and the other way round; the mean of both AUCs is free of the choice.  Passes that lack a class in a half are left
    out.  ``rows`` are those of :func:`committed_test_rows`.
    """
    half = F.when(uniform_draw(seed, 1, 0, F.col("sample_id"), "half") < 0.5, "a").otherwise("b")
    keys = ["run_name", "dataset", "stage", "epoch"]
    parts = rows.select(*keys, "label", "logit", F.explode(F.array(F.lit("all"), half)).alias("part"))
    auc = metrics.roc_auc(parts, [*keys, "part"])
    passes = auc.groupBy(*keys).agg(*[F.max(F.when(F.col("part") == part, F.col("auc"))).alias(part)
                                      for part in ("all", "a", "b")]).where("a is not null and b is not null")

    def chosen_on(part, measured_on):
        return F.max_by(measured_on, F.struct(F.col(part), -F.col("stage"), -F.col("epoch")))

    runs = passes.groupBy("run_name", "dataset").agg(
        F.count("*").alias("candidates"), F.max("all").alias("best_auc"),
        ((chosen_on("a", "b") + chosen_on("b", "a")) / 2).alias("heldout_auc"))
    return (runs.withColumn("bias", F.col("best_auc") - F.col("heldout_auc"))
            .withColumn("rank", F.rank().over(Window.partitionBy("dataset").orderBy(F.desc("heldout_auc")))))


def occupancy_bands(occupancy: DataFrame, bands: int = 10) -> DataFrame:
    """Adds ``band``: which of ``bands`` equal parts of its dataset a sample lies in, from sparse to crowded images.

    ``occupancy`` (dataset, sample_id, occupancy) is read more than once, so it should be a stored table.
    """
    ranked = running_totals(with_value_buckets(occupancy.withColumn("_one", F.lit(1)), "occupancy"), ["dataset"],
                            ["occupancy", "sample_id"], ["_one"])
    sizes = occupancy.groupBy("dataset").agg(F.count("*").alias("_size"))
    band = F.floor(F.col("_one_below") * bands / F.col("_size")).cast("int")
    return ranked.join(sizes, "dataset").select("dataset", "sample_id", "occupancy", band.alias("band"))


def error_by_occupancy(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Per run and band of image occupancy, how often and how badly the run's test predictions fail.

    ``rows`` are those of :func:`latest_committed_rows`, ``bands`` those of :func:`occupancy_bands`.  Rows whose image
    is unknown fall into band -1, without an occupancy.
    """
    tested = rows.filter(F.col("split") == "Test").withColumn("dataset", dataset_folder())
    placed = stage_table(
        tested.join(bands, ["dataset", "sample_id"], "left")
        .select("run_name", F.coalesce("band", F.lit(-1)).alias("band"), "occupancy", "label", "logit", "loss"), "banded-rows")
    keys = ["run_name", "band"]
    wrong = ((F.col("logit") > 0) != (F.col("label") == 1)).cast("int")
    errors = placed.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("occupancy").alias("mean_occupancy"),
                                       F.avg(wrong).alias("error_share"), F.avg("loss").alias("mean_loss"))
    return errors.join(metrics.roc_auc(placed, keys).select(*keys, "auc"), keys)
