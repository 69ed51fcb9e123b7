"""Evaluation metrics over stored logits: AUC, ROC, loss, confusion and audits.

Scored rows are the input of every metric: for each pass and split
(``run_name, stage, epoch, split``) only the rows of its highest attempt
count, exact repeats count once, and rows with a null or NaN logit are left
out.  Every metric takes grouping keys, so one query evaluates all runs,
stages, epochs and splits at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heplens.functions.columns import argmax_first, bce_with_logits, micros
from heplens.operators.ranking import running_totals, value_buckets, with_value_buckets
from heplens.sources.tables import stage_table

GROUP = ["run_name", "stage", "epoch", "split"]
PASS_ATTEMPT = GROUP + ["attempt"]
# Prediction rows that one task of the audit groups at a time.
AUDITED_ROWS = 1 << 18


def latest_attempt_rows(logit_rows: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Rows of the highest attempt of each group (a small stored table, so its size is known to the join)."""
    keys = list(keys)
    top = stage_table(logit_rows.groupBy(*keys).agg(F.max("attempt").alias("attempt")), "attempts")
    return logit_rows.join(top, keys + ["attempt"], "left_semi")


def scored_rows(logit_rows: DataFrame) -> DataFrame:
    """Highest attempt per group, exact repeats once, finite-or-infinite logits only."""
    return (latest_attempt_rows(logit_rows)
            .distinct()
            .filter(F.col("logit").isNotNull() & ~F.isnan("logit")))


def score_counts(scored: DataFrame, keys: Sequence[str] = GROUP, score: str = "logit",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per group and distinct score (label 1 is positive)."""
    pos = (F.col(label) == 1).cast("long")
    return (scored.groupBy(*keys, score)
            .agg(F.sum(pos).alias("pos"), F.sum(1 - pos).alias("neg")))


def _auc_from_below(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairs = (F.col("pos").cast("decimal(38,0)")
             * (F.col("neg_below") * 2 + F.col("neg")).cast("decimal(38,0)"))
    return (counts.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("_n_neg"),
        F.sum(pairs).alias("_pairs"))
        .withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                                  F.col("_pairs").cast("double")
                                  / (F.col("n_pos").cast("double") * F.col("_n_neg").cast("double") * 2.0)))
        .drop("_n_neg", "_pairs"))


def roc_auc(scored: DataFrame, keys: Sequence[str] = GROUP, score: str = "logit",
            label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half.

    ``auc = sum over distinct scores of pos*(2*neg_below + neg) / (2*P*N)``,
    null when a group has only one class.  The distinct scores of a group are
    cut into ordered value buckets: pairs inside a bucket come from a running
    sum within ``(group, bucket)``, pairs across buckets from the small
    per-bucket totals, so the counts are read once, no group is sorted in a
    single task and nothing is joined back.  Pair counts are summed as
    ``decimal(38,0)`` so billions of rows stay exact.
    """
    keys = list(keys)
    big = "decimal(38,0)"
    counts = with_value_buckets(score_counts(scored, keys, score, label), score)
    inside = Window.partitionBy(*keys, "bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("_nb", F.coalesce(F.sum("neg").over(inside), F.lit(0)))
    per_bucket = within.groupBy(*keys, "bucket").agg(
        F.sum(F.col("pos").cast(big) * (F.col("_nb") * 2 + F.col("neg")).cast(big)).alias("_pairs_in"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    lower = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    across = per_bucket.withColumn("_neg_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    pairs = F.col("_pairs_in") + F.col("pos").cast(big) * (F.col("_neg_lower") * 2).cast(big)
    return (across.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("_n_neg"),
        F.sum(pairs).alias("_pairs"))
        .withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                                  F.col("_pairs").cast("double")
                                  / (F.col("n_pos").cast("double") * F.col("_n_neg").cast("double") * 2.0)))
        .select(*keys, "n", "n_pos", "auc"))


def roc_curve(scored: DataFrame, keys: Sequence[str] = GROUP, score: str = "logit",
              label: str = "label") -> DataFrame:
    """Thinned ROC points per group with both classes.

    One point per distinct score in descending order with the counts of
    rows scoring at least that threshold.  First and last points are kept;
    a middle point is dropped when its step from the previous point equals
    the step to the next one.  A point with threshold +infinity and zero
    rates is prepended as point 0.

    The distinct scores are cut into ordered value buckets.  One window per
    ``(group, bucket)`` gives each score the counts below it in its bucket,
    whether its step equals that of the next lower score, and a running
    count of such dropped points; that table is stored once.  A small
    per-bucket table then carries counts and drops across bucket boundaries
    (including the comparison of a bucket's lowest score with the previous
    bucket's highest), and one join brings them back to the rows.
    """
    keys = list(keys)
    part = keys + ["bucket"]
    counts = with_value_buckets(score_counts(scored, keys, score, label), score)
    w = Window.partitionBy(*part).orderBy(score)
    below = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = (F.lag("pos").over(w) == F.col("pos")) & (F.lag("neg").over(w) == F.col("neg"))
    rows = stage_table(
        counts.select(*part, score, "pos", "neg",
                      F.row_number().over(w).alias("_i"),
                      F.coalesce(F.sum("pos").over(below), F.lit(0)).alias("_pos_in"),
                      F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("_neg_in"),
                      F.coalesce(same, F.lit(False)).cast("long").alias("_same"))
        .withColumn("_drops_in", F.sum("_same").over(upto)),
        "roc-rows")

    per_bucket = rows.groupBy(*part).agg(
        F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"), F.count("*").alias("_rows"),
        F.sum("_same").alias("_bsame"), F.max(score).alias("_bmax"),
        F.min_by(F.struct("pos", "neg"), score).alias("_first"),
        F.max_by(F.struct("pos", "neg", "_same", "_i"), score).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy("bucket")
    whole = Window.partitionBy(*keys)
    prev_last = F.lag("_last").over(wk)
    first_same = F.coalesce((prev_last["pos"] == F.col("_first.pos")) & (prev_last["neg"] == F.col("_first.neg")),
                            F.lit(False))
    flagged = (per_bucket
               .withColumn("_first_drop", first_same)
               .withColumn("_is_top", F.col("bucket") == F.max("bucket").over(whole)))
    # The group's highest score is always kept, even when its step matches.
    top_dropped = F.when(F.col("_last._i") == 1, F.col("_first_drop")).otherwise(F.col("_last._same") == 1)
    drops = (F.col("_bsame") + F.col("_first_drop").cast("long")
             - (F.col("_is_top") & top_dropped).cast("long"))
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (flagged.withColumn("_drops", drops)
               .select(*part, "_bmax", "_first_drop", "_is_top",
                       F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_pos_before"),
                       F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_neg_before"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                       F.coalesce(F.sum("_drops").over(before), F.lit(0)).alias("_drops_before"),
                       F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"),
                       (F.sum("_rows").over(whole) - F.sum("_drops").over(whole)).alias("_kept_total"))
               .filter((F.col("P") > 0) & (F.col("N") > 0)))

    is_top = F.col("_is_top") & (F.col(score) == F.col("_bmax"))
    dropped = ~is_top & F.when(F.col("_i") == 1, F.col("_first_drop")).otherwise(F.col("_same") == 1)
    drops_upto = F.col("_drops_before") + F.col("_first_drop").cast("long") + F.col("_drops_in")
    kept_upto = F.col("_rows_before") + F.col("_i") - drops_upto
    point = F.when(is_top, F.lit(1)).otherwise(F.col("_kept_total") - kept_upto + 1)
    here = F.struct(point.cast("int").alias("point"), F.col(score).cast("double").alias("threshold"),
                    ((F.col("N") - F.col("_neg_before") - F.col("_neg_in")) / F.col("N")).alias("fpr"),
                    ((F.col("P") - F.col("_pos_before") - F.col("_pos_in")) / F.col("P")).alias("tpr"))
    # The group's highest score also emits the origin point 0.
    origin = F.struct(F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    emitted = F.when(is_top, F.array(origin, here)).otherwise(F.array(here))
    return (rows.join(offsets, part).filter(~dropped)
            .select(*keys, F.explode(emitted).alias("_p"))
            .select(*keys, "_p.point", "_p.threshold", "_p.fpr", "_p.tpr"))


def bce_loss_per_row(scored: DataFrame) -> DataFrame:
    """Stable binary cross-entropy per sample; a repeated sample uses its smallest (batch_id, logit) row."""
    keys = GROUP + ["sample_id"]
    first = scored.groupBy(*keys).agg(F.min(F.struct("batch_id", "logit", "label")).alias("r"))
    return first.select(*keys, F.col("r.label").alias("label"), F.col("r.logit").alias("logit"),
                        bce_with_logits(F.col("r.logit"), F.col("r.label")).alias("loss"))


def mean_loss(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Mean loss of batch means weighted by batch size, with the batch and row counts."""
    keys = list(keys)
    per_batch = (scored.withColumn("_loss", bce_with_logits("logit", "label"))
                 .groupBy(*keys, "batch_id").agg(F.sum("_loss").alias("_s"), F.count("*").alias("_n")))
    return (per_batch.groupBy(*keys).agg(
        (F.sum("_s") / F.sum("_n")).alias("loss"),
        F.count("*").alias("steps"),
        F.sum("_n").alias("n")))


def confusion_at_zero(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Confusion counts and accuracy when ``logit > 0`` predicts class 1."""
    pred = F.col("logit") > 0
    actual = F.col("label") == 1

    def count(cond):
        return F.sum(cond.cast("long"))

    return (scored.groupBy(*keys).agg(
        count(pred & actual).alias("tp"), count(pred & ~actual).alias("fp"),
        count(~pred & ~actual).alias("tn"), count(~pred & actual).alias("fn"))
        .withColumn("accuracy", (F.col("tp") + F.col("tn"))
                    / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))))


def predict_class(per_row: DataFrame) -> DataFrame:
    """Class scores ``[0, logit]``, their first argmax and whether it equals the label."""
    scores = F.array(F.lit(0.0), F.col("logit").cast("double"))
    return (per_row.withColumn("scores", scores)
            .withColumn("predicted", argmax_first("scores"))
            .withColumn("correct", F.col("predicted") == F.col("label"))
            .select(*GROUP, "sample_id", "scores", "predicted", "correct"))


def duplicate_prediction_audit(logit_rows: DataFrame) -> DataFrame:
    """Replayed and conflicting prediction rows per pass, split and attempt.

    One chain of narrowing aggregations, so the raw rows are grouped once:
    copies of each exact row, then rows and distinct rows per sample and
    logit value, then distinct logit values per sample (null and NaN are
    values too; grouping keeps both), then totals per pass.  The rows are
    dealt by sample first, to as many tasks as keep each one's share small:
    a single compressed file part can hold tens of millions of them.
    """
    cols = logit_rows.columns
    tasks = max(logit_rows.sparkSession.sparkContext.defaultParallelism, logit_rows.count() // AUDITED_ROWS + 1)
    copies = logit_rows.repartition(tasks, *PASS_ATTEMPT, "sample_id").groupBy(*cols).agg(F.count("*").alias("_copies"))
    per_value = copies.groupBy(*PASS_ATTEMPT, "sample_id", "logit").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct"))
    per_sample = per_value.groupBy(*PASS_ATTEMPT, "sample_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"),
        F.count("*").alias("_values"),
        F.sum(F.when(F.col("logit").isNull(), F.col("_rows")).otherwise(0)).alias("_null"),
        F.sum(F.when(F.isnan("logit"), F.col("_rows")).otherwise(0)).alias("_nan"))
    return (per_sample.groupBy(*PASS_ATTEMPT).agg(
        F.sum("_rows").alias("n_rows"), F.sum("_distinct").alias("n_distinct"),
        F.sum((F.col("_values") >= 2).cast("long")).alias("n_conflicts"),
        F.sum("_null").alias("n_null"), F.sum("_nan").alias("n_nan"))
        .select(*PASS_ATTEMPT, "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
                "n_conflicts", "n_null", "n_nan"))


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact lower median of a numeric column per group (the ``ceil(n/2)``-th smallest value).

    Values are bucketed by their distance from the group's minimum, so
    values that are large but close together (timestamps of one pass) still
    spread over many buckets instead of sharing one.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("cnt"))
    base = counts.groupBy(*keys).agg(F.min(value).alias("_base"), F.sum("cnt").alias("_n"))
    shifted = counts.join(base, keys).withColumn("_offset", F.col(value) - F.col("_base"))
    ranked = running_totals(shifted.withColumn("bucket", value_buckets("_offset")), keys, [value], ["cnt"])
    k = F.floor((F.col("_n") + 1) / 2)
    return (ranked.filter((F.col("cnt_below") < k) & (k <= F.col("cnt_below") + F.col("cnt")))
            .select(*keys, F.col(value).alias("median")))


def epoch_durations(logit_rows: DataFrame, late_minutes: int = 30) -> DataFrame:
    """Wall time, throughput and late batches of each scored pass.

    A batch is late when its first scoring time exceeds the pass's lower
    median batch time by more than ``late_minutes``.  The raw rows are
    deduplicated and reduced to one row per batch in a single pass; the pass
    totals, the median and the late count all read that stored batch table.
    """
    batches = stage_table(
        logit_rows.distinct().groupBy(*PASS_ATTEMPT, "batch_id").agg(
            F.count("*").alias("_rows"), F.min("scored_at").alias("_t"), F.max("scored_at").alias("_t_last"))
        .withColumn("_us", micros("_t")),
        "batch-times")
    passes = batches.groupBy(*PASS_ATTEMPT).agg(
        F.sum("_rows").alias("n_rows"), F.min("_t").alias("first_scored"),
        F.max("_t_last").alias("last_scored"))
    median = lower_median(batches, PASS_ATTEMPT, "_us")
    late = (batches.join(median, PASS_ATTEMPT)
            .groupBy(*PASS_ATTEMPT)
            .agg(F.sum((F.col("_us") - F.col("median") > late_minutes * 60 * 1_000_000).cast("long"))
                 .alias("n_late_batches")))
    seconds = (micros("last_scored") - micros("first_scored")).cast("double") / 1e6
    return (passes.join(late, PASS_ATTEMPT, "left")
            .withColumn("seconds", seconds)
            .withColumn("rows_per_second", F.when(F.col("seconds") > 0, F.col("n_rows") / F.col("seconds")))
            .select(*PASS_ATTEMPT, "n_rows", "first_scored", "last_scored", "seconds", "rows_per_second",
                    F.coalesce("n_late_batches", F.lit(0)).alias("n_late_batches")))


def approx_auc_binned(scored: DataFrame, keys: Sequence[str] = GROUP, side: int = 32) -> DataFrame:
    """Approximate AUC from bins of equal row count, ``side`` squared for each group.

    Bins lie between quantiles, and a score equal to a quantile has a bin of
    its own.  Pairs within one bin count half, so the error is at most half the
    larger class's share in a bin, about one thousandth, whatever the scores'
    scale.  Each score is looked up among every ``side``-th quantile first and
    then among the ``side`` before it.
    """
    keys, bins = list(keys), side * side
    cuts = stage_table(scored.groupBy(*keys).agg(
        F.percentile_approx("logit", [i / bins for i in range(1, bins + 1)], 10 * bins).alias("_cuts")), "auc-bins")
    cuts = cuts.withColumn("_every", F.transform(F.sequence(F.lit(1), F.lit(side)), lambda i: F.col("_cuts")[i * side - 1]))

    def rank(before) -> F.Column:
        coarse = F.size(F.filter("_every", before))
        return coarse * side + F.size(F.filter(F.slice("_cuts", coarse * side + 1, F.lit(side)), before))

    place = rank(lambda cut: cut < F.col("logit")) + rank(lambda cut: cut <= F.col("logit"))
    pos = (F.col("label") == 1).cast("long")
    binned = (scored.groupBy(*keys, "logit").agg(F.sum(pos).alias("pos"), F.sum(1 - pos).alias("neg"))
              .join(cuts, keys).withColumn("_bin", place)
              .groupBy(*keys, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = binned.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    out = _auc_from_below(below, keys)
    return (out.filter(F.col("auc").isNotNull())
            .select(*keys, "n", F.col("auc").alias("auc_approx")))


def approx_logit_quantiles(scored: DataFrame, keys: Sequence[str] = GROUP + ["label"],
                           accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of logits per group."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    q = F.percentile_approx("logit", probs, accuracy)
    names = ["q01", "q25", "q50", "q75", "q99"]
    return (scored.groupBy(*keys).agg(F.count("*").alias("n"), q.alias("_q"))
            .select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct_samples(logit_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (split, sample_id) per run, with its exact row count."""
    sample = F.xxhash64("split", "sample_id")
    return logit_rows.groupBy("run_name").agg(
        F.approx_count_distinct(sample, rsd).alias("approx_samples"),
        F.count("*").alias("exact_rows"))


def flatten_batches(batches: DataFrame, keys: Sequence[str] = GROUP + ["batch_id"]) -> DataFrame:
    """One row per element of per-batch ``labels`` and ``logits`` arrays, paired by position."""
    keys = list(keys)
    return (batches.select(*keys, F.posexplode(F.arrays_zip("labels", "logits")).alias("pos", "z"))
            .select(*keys, F.col("pos").cast("int").alias("pos"),
                    F.col("z.labels").cast("int").alias("label"),
                    F.col("z.logits").cast("double").alias("logit")))
