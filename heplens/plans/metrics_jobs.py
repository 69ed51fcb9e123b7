"""Metric jobs over stored logits (``logit_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heplens.operators import metrics, sketches
from heplens.sources.tables import read_table, stage_table

# Scored rows: highest attempt per pass and split, exact repeats once, finite logits.
SCORED_ROWS_SQL = """
WITH top AS (
  SELECT run_name, stage, epoch, split, max(attempt) AS attempt
  FROM logit_rows GROUP BY run_name, stage, epoch, split)
SELECT DISTINCT l.*
FROM logit_rows l JOIN top USING (run_name, stage, epoch, split, attempt)
WHERE l.logit IS NOT NULL AND NOT isnan(l.logit)
"""

ROC_AUC_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL}),
c AS (
  SELECT run_name, stage, epoch, split, logit,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM scored GROUP BY run_name, stage, epoch, split, logit),
b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name, stage, epoch, split ORDER BY logit
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM c)
SELECT run_name, stage, epoch, split,
       CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_pos,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (2 * neg_below + neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM b GROUP BY run_name, stage, epoch, split
"""

ROC_CURVE_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL}),
c AS (
  SELECT run_name, stage, epoch, split, logit,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM scored GROUP BY run_name, stage, epoch, split, logit),
t AS (
  SELECT run_name, stage, epoch, split, sum(pos) AS P, sum(neg) AS N
  FROM c GROUP BY run_name, stage, epoch, split HAVING sum(pos) > 0 AND sum(neg) > 0),
d AS (
  SELECT c.*, t.P, t.N,
         sum(c.pos) OVER w AS tps, sum(c.neg) OVER w AS fps,
         lag(c.pos) OVER w2 AS prev_pos, lag(c.neg) OVER w2 AS prev_neg,
         lead(c.pos) OVER w2 AS next_pos, lead(c.neg) OVER w2 AS next_neg
  FROM c JOIN t USING (run_name, stage, epoch, split)
  WINDOW w AS (PARTITION BY run_name, stage, epoch, split ORDER BY logit DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY run_name, stage, epoch, split ORDER BY logit DESC)),
k AS (
  SELECT * FROM d
  WHERE prev_pos IS NULL OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg))
SELECT run_name, stage, epoch, split,
       CAST(row_number() OVER (PARTITION BY run_name, stage, epoch, split ORDER BY logit DESC) AS INTEGER) AS point,
       logit AS threshold, fps / N AS fpr, tps / P AS tpr
FROM k
UNION ALL
SELECT run_name, stage, epoch, split, 0, 'Infinity'::DOUBLE, 0.0, 0.0 FROM t
"""

BCE_LOSS_PER_ROW_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, stage, epoch, split, sample_id
                               ORDER BY batch_id, logit, label) AS rn
  FROM scored)
SELECT run_name, stage, epoch, split, sample_id, label, logit,
       greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit))) AS loss
FROM r WHERE rn = 1
"""

PREDICT_CLASS_SQL = f"""
WITH p AS ({BCE_LOSS_PER_ROW_SQL})
SELECT run_name, stage, epoch, split, sample_id, [0.0, logit] AS scores,
       CAST(CASE WHEN logit > 0 THEN 1 ELSE 0 END AS INTEGER) AS predicted,
       CASE WHEN logit > 0 THEN 1 ELSE 0 END = label AS correct
FROM p
"""

MEAN_LOSS_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL}),
b AS (
  SELECT run_name, stage, epoch, split, batch_id,
         sum(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))) AS s, count(*) AS n
  FROM scored GROUP BY run_name, stage, epoch, split, batch_id)
SELECT run_name, stage, epoch, split, sum(s) / sum(n) AS loss,
       CAST(count(*) AS BIGINT) AS steps, CAST(sum(n) AS BIGINT) AS n
FROM b GROUP BY run_name, stage, epoch, split
"""

CONFUSION_AT_ZERO_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL})
SELECT run_name, stage, epoch, split,
       CAST(sum(CASE WHEN logit > 0 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN logit > 0 AND label <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN logit <= 0 AND label <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
       CAST(sum(CASE WHEN logit <= 0 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       sum(CASE WHEN (logit > 0) = (label = 1) THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM scored GROUP BY run_name, stage, epoch, split
"""

DUPLICATE_PREDICTION_AUDIT_SQL = """
WITH copies AS (
  SELECT run_name, stage, epoch, split, batch_id, sample_id, label, logit, scored_at, attempt,
         count(*) AS copies
  FROM logit_rows GROUP BY ALL),
c AS (
  SELECT run_name, stage, epoch, split, attempt, sum(copies) AS n_rows, count(*) AS n_distinct,
         sum(CASE WHEN logit IS NULL THEN copies ELSE 0 END) AS n_null,
         sum(CASE WHEN isnan(logit) THEN copies ELSE 0 END) AS n_nan
  FROM copies GROUP BY run_name, stage, epoch, split, attempt),
v AS (
  SELECT run_name, stage, epoch, split, attempt, sample_id, count(DISTINCT coalesce(CAST(logit AS VARCHAR), 'null')) AS k
  FROM copies GROUP BY run_name, stage, epoch, split, attempt, sample_id),
x AS (
  SELECT run_name, stage, epoch, split, attempt, sum(CASE WHEN k >= 2 THEN 1 ELSE 0 END) AS n_conflicts
  FROM v GROUP BY run_name, stage, epoch, split, attempt)
SELECT run_name, stage, epoch, split, attempt, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_distinct AS BIGINT) AS n_distinct, CAST(n_rows - n_distinct AS BIGINT) AS n_repeats,
       CAST(n_conflicts AS BIGINT) AS n_conflicts, CAST(n_null AS BIGINT) AS n_null, CAST(n_nan AS BIGINT) AS n_nan
FROM c JOIN x USING (run_name, stage, epoch, split, attempt)
"""

EPOCH_DURATIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM logit_rows),
p AS (
  SELECT run_name, stage, epoch, split, attempt, count(*) AS n_rows,
         min(scored_at) AS first_scored, max(scored_at) AS last_scored
  FROM rows GROUP BY run_name, stage, epoch, split, attempt),
b AS (
  SELECT run_name, stage, epoch, split, attempt, batch_id, min(scored_at) AS t
  FROM rows GROUP BY run_name, stage, epoch, split, attempt, batch_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, stage, epoch, split, attempt ORDER BY t) AS rn,
         count(*) OVER (PARTITION BY run_name, stage, epoch, split, attempt) AS nb
  FROM b),
m AS (SELECT run_name, stage, epoch, split, attempt, t AS median FROM r WHERE rn = (nb + 1) // 2),
l AS (
  SELECT b.run_name, b.stage, b.epoch, b.split, b.attempt,
         sum(CASE WHEN b.t > m.median + INTERVAL 30 MINUTE THEN 1 ELSE 0 END) AS n_late
  FROM b JOIN m USING (run_name, stage, epoch, split, attempt)
  GROUP BY b.run_name, b.stage, b.epoch, b.split, b.attempt)
SELECT p.run_name, p.stage, p.epoch, p.split, p.attempt, CAST(p.n_rows AS BIGINT) AS n_rows,
       p.first_scored, p.last_scored,
       CAST(epoch_us(p.last_scored) - epoch_us(p.first_scored) AS DOUBLE) / 1e6 AS seconds,
       CASE WHEN p.last_scored > p.first_scored
            THEN p.n_rows / (CAST(epoch_us(p.last_scored) - epoch_us(p.first_scored) AS DOUBLE) / 1e6) END
         AS rows_per_second,
       CAST(l.n_late AS BIGINT) AS n_late_batches
FROM p JOIN l USING (run_name, stage, epoch, split, attempt)
"""


def _logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logit_rows")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_rows(_logits(spark, data_dir))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of raw logits for every run, stage, epoch and split."""
    return metrics.roc_auc(_scored(spark, data_dir))


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points for every run, stage, epoch and split with both classes."""
    return metrics.roc_curve(_scored(spark, data_dir))


def bce_loss_per_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable binary cross-entropy of every scored sample."""
    return metrics.bce_loss_per_row(_scored(spark, data_dir))


def mean_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss per run, stage, epoch and split as the trainer reports it."""
    return metrics.mean_loss(_scored(spark, data_dir))


def confusion_at_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and accuracy at logit threshold zero."""
    return metrics.confusion_at_zero(_scored(spark, data_dir))


def predict_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Argmax class of the two class scores ``[0, logit]`` per scored sample."""
    return metrics.predict_class(metrics.bce_loss_per_row(_scored(spark, data_dir)))


def duplicate_prediction_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed and conflicting prediction rows per pass, split and attempt."""
    return metrics.duplicate_prediction_audit(_logits(spark, data_dir))


def epoch_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time, throughput and late batches per scored pass."""
    return metrics.epoch_durations(_logits(spark, data_dir))


def approx_auc_binned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned approximate AUC for dashboards over all runs."""
    return metrics.approx_auc_binned(_scored(spark, data_dir))


def approx_logit_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate logit quantiles per run, stage, epoch, split and label."""
    return metrics.approx_logit_quantiles(_scored(spark, data_dir))


def approx_distinct_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct samples scored per run, with exact row counts."""
    return metrics.approx_distinct_samples(_logits(spark, data_dir))


def rolling_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC pooled over five epochs, from stored summaries of each pass."""
    return sketches.rolling_auc(stage_table(sketches.summarize_passes(_scored(spark, data_dir)), "pass-summaries"))
