"""Turning raw logits into probabilities, one calibration for each run."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.operators import metrics
from heplens.session import row_batches
from heplens.sources.tables import stage_table

BLOCK_SCHEMA = "run_name string, block int, low double, high double, n bigint, n_pos bigint"
_ARROW_SCHEMA = pa.schema([("run_name", pa.string()), ("block", pa.int32()), ("low", pa.float64()),
                           ("high", pa.float64()), ("n", pa.int64()), ("n_pos", pa.int64())])


def _pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring blocks of a run until the share of positives rises from block to block.

    Blocks (run_name, low, high, n, n_pos) come in ascending order.  Shares are compared as whole numbers.
    """
    def numbered(run, blocks):
        rows = [(run, i, *block) for i, block in enumerate(blocks)]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], f.type) for i, f in enumerate(_ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

    run, blocks = None, []
    for batch in batches:
        for name, low, high, n, n_pos in zip(*(column.to_pylist() for column in batch.columns)):
            if name != run:
                yield numbered(run, blocks)
                run, blocks = name, []
            while blocks and blocks[-1][3] * n >= n_pos * blocks[-1][2]:
                low, _, more, more_pos = blocks.pop()
                n, n_pos = n + more, n_pos + more_pos
            blocks.append((low, high, n, n_pos))
    yield numbered(run, blocks)


def calibrate_logits(rows: DataFrame) -> DataFrame:
    """Per run, the rising step function of the logit that fits the labels best (least squares).

    ``rows`` are scored rows (run_name, logit, label).  One row per step: its number, the smallest and greatest logit in
    it, its rows and positives, and their share as probability.  Runs are cut into ranges of logits, which tasks pool
    apart; joining the ranges' blocks gives the same steps as pooling all at once.  What is left of a run by then is
    small: n rows have at most about n^(2/3) rising shares in a range.
    """
    logit = F.col("logit")
    counts = metrics.score_counts(rows, ["run_name"]).select(
        "run_name", logit.alias("low"), logit.alias("high"), (F.col("pos") + F.col("neg")).alias("n"),
        F.col("pos").alias("n_pos"))
    order = ["run_name", "low"]
    with row_batches(rows.sparkSession):
        ranges = stage_table(counts, "logit-counts").repartitionByRange(*order).sortWithinPartitions(*order)
        pooled = ranges.mapInArrow(_pool_violators, BLOCK_SCHEMA).drop("block")
        steps = stage_table(pooled.repartition("run_name").sortWithinPartitions(*order)
                            .mapInArrow(_pool_violators, BLOCK_SCHEMA), "calibration")
    return steps.withColumn("probability", F.col("n_pos") / F.col("n"))
