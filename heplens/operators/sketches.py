"""AUC of any union of passes from small stored summaries, without reading the scored rows again.

A summary is a mergeable quantile sketch (KLL) of the logits of one pass and class.  Merging the summaries of several
passes gives the same kind of summary of all their rows, so a new window of passes costs a few kilobytes a pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heplens.functions.arrow import list_rows
from heplens.operators.metrics import GROUP
from heplens.session import prepare_python_udfs

# Size of the sketches; ranks are then off by about 0.001 at most.
SKETCH_SIZE = 4096
# Equally likely logits that stand for all those of a class.
POINTS = 1024


def summarize_passes(scored: DataFrame) -> DataFrame:
    """One summary of the logits per pass, split and class: (run_name, stage, epoch, split, positive, n, sketch)."""
    return scored.groupBy(*GROUP, (F.col("label") == 1).alias("positive")).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double(F.col("logit").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))


@F.arrow_udf(T.DoubleType())
def _auc_of_points(positive: pa.Array, negative: pa.Array) -> pa.Array:
    """The share of pairs whose positive logit is higher, ties half; both lists ascend."""
    found = []
    for high, low in zip(list_rows(positive, np.float64), list_rows(negative, np.float64)):
        below = None if high is None else np.searchsorted(low, high, "left") + np.searchsorted(low, high, "right")
        found.append(None if below is None else float(below.sum()) / (2 * len(high) * len(low)))
    return pa.array(found, pa.float64())


def rolling_auc(summaries: DataFrame, passes: int = 5) -> DataFrame:
    """AUC pooled over each pass and the epochs just before it, ``passes`` epoch numbers in all.

    Returns run_name, stage, epoch, split, passes (epochs of the window that have rows), n, n_pos and auc_approx, null
    where the window lacks a class.  Windows stay within a run, stage and split; later epochs never change a row.
    """
    prepare_python_udfs(summaries.sparkSession)
    own = summaries.select(*GROUP).distinct()
    reached = summaries.withColumnRenamed("epoch", "_from").withColumn(
        "epoch", F.explode(F.sequence(F.col("_from"), F.col("_from") + passes - 1)))
    positive = F.col("positive")
    pooled = reached.join(own, GROUP, "left_semi").groupBy(*GROUP).agg(
        F.count_distinct("_from").alias("passes"), F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(positive, F.col("n"))), F.lit(0)).alias("n_pos"),
        F.kll_merge_agg_double(F.when(positive, F.col("sketch"))).alias("_pos"),
        F.kll_merge_agg_double(F.when(~positive, F.col("sketch"))).alias("_neg"))
    both = (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n"))
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = [F.when(both, F.kll_sketch_get_quantile_double(sketch, ranks)) for sketch in ("_pos", "_neg")]
    return pooled.select(*GROUP, "passes", "n", "n_pos", _auc_of_points(*points).alias("auc_approx"))
