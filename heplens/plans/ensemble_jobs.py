"""Jobs over all runs of a dataset, with DuckDB reference SQL beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heplens.operators import calibration, ensembles, images
from heplens.plans import image_jobs, run_jobs
from heplens.plans.metrics_jobs import BCE_LOSS_PER_ROW_SQL
from heplens.sources.tables import read_table, stage_table

_MEMBER_ROWS_SQL = f"""
SELECT p.*, d.dataset
FROM ({BCE_LOSS_PER_ROW_SQL}) p
JOIN (SELECT run_name, dataset FROM ({run_jobs.PARSE_RUN_CONFIGS_SQL}) WHERE stage = 1) d USING (run_name)
JOIN ({run_jobs.COMMITTED_PASS_SQL}) c USING (run_name, stage, epoch)
QUALIFY dense_rank() OVER (PARTITION BY p.run_name, p.split ORDER BY p.stage DESC, p.epoch DESC) = 1
"""

SUSPECT_LABELS_SQL = f"""
SELECT dataset, split, sample_id, label, count(*) AS n_runs,
       count(*) FILTER ((logit > 0) <> (label = 1)) AS n_wrong,
       count(*) FILTER ((logit > 0) <> (label = 1)) / count(*) AS wrong_share,
       avg(loss) AS mean_loss, avg(logit) AS mean_logit
FROM ({_MEMBER_ROWS_SQL}) GROUP BY ALL
"""

ENSEMBLE_EVALUATION_SQL = f"""
WITH m AS (SELECT * FROM ({_MEMBER_ROWS_SQL}) WHERE split = 'Test'),
e AS (SELECT dataset, sample_id, label, avg(logit) AS logit FROM m GROUP BY ALL),
scores AS (SELECT dataset, NULL AS run_name, label, logit FROM e
           UNION ALL SELECT dataset, run_name, label, logit FROM m),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY dataset, run_name, logit) - 1) / 2 AS r
  FROM scores WINDOW w AS (PARTITION BY dataset, run_name ORDER BY logit)),
auc AS (
  SELECT dataset, run_name, (sum(r) FILTER (label = 1) - p * (p + 1) / 2) / nullif(p * (count(*) - p), 0) AS auc
  FROM (SELECT *, count(*) FILTER (label = 1) OVER (PARTITION BY dataset, run_name) AS p FROM ranked)
  GROUP BY dataset, run_name, p),
best AS (
  SELECT dataset, count(*) AS n_runs, max(auc) AS best_run_auc,
         arg_min(run_name, {{'a': -auc, 'r': run_name}}) FILTER (auc IS NOT NULL) AS best_run
  FROM auc WHERE run_name IS NOT NULL GROUP BY dataset),
loss AS (
  SELECT dataset, count(*) AS n_samples,
         avg(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))) AS ensemble_loss
  FROM e GROUP BY dataset)
SELECT dataset, n_runs, n_samples, a.auc AS ensemble_auc, ensemble_loss, best_run, best_run_auc,
       a.auc - best_run_auc AS gain
FROM best JOIN loss USING (dataset) JOIN (SELECT dataset, auc FROM auc WHERE run_name IS NULL) a USING (dataset)
"""

LEADER_SIGNIFICANCE_SQL = f"""
WITH m AS (SELECT dataset, run_name, sample_id, label, avg(logit) AS z
           FROM ({_MEMBER_ROWS_SQL}) WHERE split = 'Test' GROUP BY ALL),
l AS (SELECT dataset, best_run AS leader FROM ({ENSEMBLE_EVALUATION_SQL}) WHERE best_run IS NOT NULL),
s AS (SELECT m.*, leader, b.z AS zl FROM m JOIN l USING (dataset)
      JOIN m b ON b.dataset = m.dataset AND b.run_name = leader AND b.sample_id = m.sample_id AND b.label = m.label
      WHERE m.run_name <> leader),
-- every positive beside every negative: 1 if it scores higher, 1/2 on ties
p AS (SELECT a.run_name, a.sample_id AS pos_id, b.sample_id AS neg_id,
             (sign(a.z - b.z) + 1) / 2 AS own, (sign(a.zl - b.zl) + 1) / 2 AS led
      FROM s a JOIN s b ON a.run_name = b.run_name AND a.label = 1 AND b.label <> 1),
v AS (SELECT run_name, var_samp(d) AS v FROM (
        SELECT run_name, pos_id, avg(led - own) AS d FROM p GROUP BY ALL) GROUP BY run_name),
w AS (SELECT run_name, var_samp(d) AS w FROM (
        SELECT run_name, neg_id, avg(led - own) AS d FROM p GROUP BY ALL) GROUP BY run_name),
a AS (SELECT run_name, avg(own) AS auc, avg(led) AS leader_auc FROM p GROUP BY run_name),
n AS (SELECT run_name, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label <> 1) AS n_neg FROM s GROUP BY run_name)
SELECT dataset, run_name, leader, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc, leader_auc,
       leader_auc - auc AS diff, sqrt(v / n_pos + w / n_neg) AS std_error,
       (leader_auc - auc) / nullif(sqrt(v / n_pos + w / n_neg), 0) AS z
FROM (SELECT DISTINCT dataset, run_name FROM m) JOIN l USING (dataset)
LEFT JOIN n USING (run_name) LEFT JOIN a USING (run_name) LEFT JOIN v USING (run_name) LEFT JOIN w USING (run_name)
WHERE run_name <> leader
"""

SELECTION_BIAS_SQL = f"""
WITH r AS (
  SELECT run_name, d.dataset, stage, epoch, label, logit,
         CAST('0x' || substr(md5('42:1:0:' || sample_id || ':half'), 1, 8) AS BIGINT) / 4294967296 < 0.5 AS first_half
  FROM ({BCE_LOSS_PER_ROW_SQL}) p
  JOIN (SELECT run_name, dataset FROM ({run_jobs.PARSE_RUN_CONFIGS_SQL}) WHERE stage = 1) d USING (run_name)
  JOIN ({run_jobs.COMMITTED_PASS_SQL}) c USING (run_name, stage, epoch)
  WHERE split = 'Test'),
parts AS (SELECT *, 'all' AS part FROM r UNION ALL SELECT *, CASE WHEN first_half THEN 'a' ELSE 'b' END FROM r),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_name, stage, epoch, part, logit) - 1) / 2 AS r
  FROM parts WINDOW w AS (PARTITION BY run_name, stage, epoch, part ORDER BY logit)),
auc AS (
  SELECT run_name, dataset, stage, epoch, part, count(*) FILTER (label = 1) AS p,
         (sum(r) FILTER (label = 1) - p * (p + 1) / 2) / nullif(p * (count(*) - p), 0) AS auc
  FROM ranked GROUP BY run_name, dataset, stage, epoch, part),
passes AS (
  SELECT run_name, dataset, stage, epoch, max(auc) FILTER (part = 'all') AS whole, max(auc) FILTER (part = 'a') AS a,
         max(auc) FILTER (part = 'b') AS b
  FROM auc GROUP BY run_name, dataset, stage, epoch HAVING a IS NOT NULL AND b IS NOT NULL),
runs AS (
  SELECT run_name, dataset, count(*) AS candidates, max(whole) AS best_auc,
         (first(b ORDER BY a DESC, stage, epoch) + first(a ORDER BY b DESC, stage, epoch)) / 2 AS heldout_auc
  FROM passes GROUP BY run_name, dataset)
SELECT *, best_auc - heldout_auc AS bias, rank() OVER (PARTITION BY dataset ORDER BY heldout_auc DESC) AS rank FROM runs
"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensembles.latest_committed_rows(read_table(spark, data_dir, "logit_rows"),
                                           read_table(spark, data_dir, "run_state"), run_jobs.configs(spark, data_dir))


def suspect_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scored image, how many runs contradict its label."""
    return ensembles.suspect_labels(_rows(spark, data_dir))


def ensemble_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the mean logits of all runs against the best single run."""
    return ensembles.ensemble_evaluation(stage_table(_rows(spark, data_dir), "member-rows"))


def leader_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which runs are really worse than the best one of their dataset, and which only by chance."""
    return ensembles.leader_significance(stage_table(_rows(spark, data_dir), "member-rows"))


def selection_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each run's best AUC comes from choosing its best epoch on the images that measure it."""
    rows = ensembles.committed_test_rows(read_table(spark, data_dir, "logit_rows"),
                                         read_table(spark, data_dir, "run_state"), run_jobs.configs(spark, data_dir))
    return ensembles.selection_bias(rows)


def calibrate_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities for the raw test logits of each run's latest committed pass."""
    return calibration.calibrate_logits(_rows(spark, data_dir).filter(F.col("split") == "Test"))


def error_by_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the runs fail on sparse or on crowded images."""
    tested = image_jobs.accepted(spark, data_dir).filter(F.col("split") == "Test")
    occupancy = stage_table(images.occupancy(tested).drop("split"), "occupancy", ["dataset"])
    return ensembles.error_by_occupancy(_rows(spark, data_dir), ensembles.occupancy_bands(occupancy))
