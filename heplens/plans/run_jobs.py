"""Run bookkeeping jobs over launcher, tracker, run-state and checkpoint tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heplens.operators import batching, metrics
from heplens.plans.metrics_jobs import BCE_LOSS_PER_ROW_SQL, MEAN_LOSS_SQL, ROC_AUC_SQL
from heplens.operators import runs as ops
from heplens.session import work_path
from heplens.sources import runs as src
from heplens.sources.tables import read_table, write_table

# DuckDB reference SQL over the raw tables, used by the tests to check the
# jobs below on small inputs.  NaN is tested through the text form because
# DuckDB folds isnan() on a Parquet column to false when the file's column
# statistics hold no NaN, even where the values do.

PARSE_RUN_CONFIGS_SQL = """
WITH s AS (SELECT DISTINCT ON (submit_id) * FROM job_submissions),
t AS (
  SELECT *, CASE WHEN trim(argv, E' \\t\\n\\r\\f\\v') = '' THEN []
                 ELSE string_split_regex(trim(argv, E' \\t\\n\\r\\f\\v'), '\\s+') END AS tok,
         CASE WHEN regexp_matches(trainer, '(^|/)coat_perl/trainer\\.py$') THEN 5
              WHEN regexp_matches(trainer, '(^|/)effswin/trainer(128)?\\.py$') THEN 8 END AS n_args,
         CASE WHEN regexp_matches(trainer, '(^|/)coat_perl/trainer\\.py$') THEN 'pad128_rot60'
              WHEN regexp_matches(trainer, '(^|/)effswin/trainer\\.py$') THEN 'resize224_rot20'
              WHEN regexp_matches(trainer, '(^|/)effswin/trainer128\\.py$') THEN 'pad128_rot20' END AS preset,
         CASE WHEN starts_with(trainer, 'ML_Tau/') THEN 'tau' WHEN starts_with(trainer, 'ML_Top/') THEN 'top' END
           AS dataset
  FROM s),
v AS (
  SELECT *, tok[4] AS run_name FROM t
  WHERE n_args IS NOT NULL AND dataset IS NOT NULL AND len(tok) = n_args
    AND list_bool_and([regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL
                       FOR x IN list_select(tok, CASE WHEN n_args = 8 THEN [1, 5, 6] ELSE [1, 5] END)])
    AND list_bool_and([regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                       FOR x IN list_select(tok, CASE WHEN n_args = 8 THEN [2, 3, 7, 8] ELSE [2, 3] END)])),
f AS (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY submitted_at, submit_id) AS rn,
         count(*) OVER (PARTITION BY run_name) AS n_submissions
  FROM v)
SELECT run_name, 1 AS stage, dataset, preset, CAST(tok[1] AS INTEGER) AS epochs, CAST(tok[2] AS DOUBLE) AS lr,
       CAST(tok[3] AS DOUBLE) AS weight_decay, CAST(tok[5] AS INTEGER) AS batch_size, submit_id,
       CAST(n_submissions AS BIGINT) AS n_submissions
FROM f WHERE rn = 1
UNION ALL
SELECT run_name, 2, dataset, preset, CAST(tok[6] AS INTEGER), CAST(tok[7] AS DOUBLE), CAST(tok[8] AS DOUBLE),
       CAST(tok[5] AS INTEGER), submit_id, CAST(n_submissions AS BIGINT)
FROM f WHERE rn = 1 AND n_args = 8
"""

SUBMISSION_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM job_submissions),
t AS (SELECT *, string_split_regex(trim(argv), '\\s+') AS tok FROM s)
SELECT tok[4] AS run_name, CAST(count(*) AS BIGINT) AS n_submissions,
       CAST(count(*) FILTER (WHERE queue = 'preempt') AS BIGINT) AS n_preempt,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
       max(wall_hours) AS max_wall_hours
FROM t WHERE len(tok) >= 4 AND trim(argv) <> ''
GROUP BY tok[4]
"""

LATEST_RUN_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_state),
r AS (
  SELECT *, coalesce(current_stage, 1) AS stage,
         row_number() OVER (PARTITION BY run_name
                            ORDER BY written_at DESC, coalesce(current_stage, 1) DESC, present_epoch DESC) AS rn,
         count(*) OVER (PARTITION BY run_name) AS n_saves
  FROM d)
SELECT run_name, run_id, stage, present_epoch AS next_epoch, present_lr AS next_lr, present_wd AS weight_decay,
       total_epochs, is_new, written_at, CAST(n_saves AS BIGINT) AS n_saves
FROM r WHERE rn = 1
"""

LOG_EPOCH_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM epoch_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, stage, epoch
                               ORDER BY logged_at DESC NULLS LAST, run_id DESC NULLS LAST,
                                        train_auc DESC NULLS LAST, val_auc DESC NULLS LAST,
                                        train_loss DESC NULLS LAST, val_loss DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY run_name, stage, epoch) AS n_records
  FROM d)
SELECT run_name, run_id, stage, epoch, train_auc, val_auc, train_loss, val_loss, logged_at,
       CAST(n_records AS BIGINT) AS n_records
FROM r WHERE rn = 1
"""

CHECKPOINT_INTEGRITY_SQL = """
WITH pp AS (
  SELECT run_name, stage, epoch, param, count(*) AS n_rows,
         sum(CASE WHEN len(weights) <> n OR len(moment1) <> n OR len(moment2) <> n THEN 1 ELSE 0 END) AS se,
         sum(len(list_filter(weights, lambda x: CAST(x AS VARCHAR) = 'nan'))) AS nn,
         max(steps) AS steps, max(saved_at) AS saved_at
  FROM (SELECT *, CASE WHEN len(shape) = 0 THEN 1 ELSE list_reduce(shape, lambda a, b: a * b) END AS n
        FROM param_snapshots)
  GROUP BY run_name, stage, epoch, param),
rp AS (SELECT run_name, list(DISTINCT param) AS all_params FROM param_snapshots GROUP BY run_name),
ck AS (
  SELECT run_name, stage, epoch, CAST(sum(n_rows) AS BIGINT) AS n_params, list(param) AS have,
         coalesce(list(param) FILTER (WHERE n_rows > 1), []) AS rep,
         CAST(sum(se) AS BIGINT) AS shape_errors, CAST(sum(nn) AS BIGINT) AS nan_values,
         max(steps) AS steps, max(saved_at) AS saved_at
  FROM pp GROUP BY run_name, stage, epoch)
SELECT ck.run_name, ck.stage, ck.epoch, ck.n_params,
       list_sort(list_filter(rp.all_params, lambda x: NOT list_contains(ck.have, x))) AS missing,
       list_sort(ck.rep) AS repeated, ck.shape_errors, ck.nan_values,
       len(list_filter(rp.all_params, lambda x: NOT list_contains(ck.have, x))) = 0 AND len(ck.rep) = 0
         AND ck.shape_errors = 0 AND ck.nan_values = 0 AS ok,
       ck.steps, ck.saved_at
FROM ck JOIN rp USING (run_name)
"""

BEST_CHECKPOINT_SQL = f"""
WITH e AS ({LOG_EPOCH_METRICS_SQL}),
i AS ({CHECKPOINT_INTEGRITY_SQL}),
c AS (
  SELECT e.run_name, e.stage, e.epoch, e.val_auc, i.steps, i.saved_at,
         row_number() OVER (PARTITION BY e.run_name ORDER BY e.val_auc DESC, e.stage, e.epoch) AS rn
  FROM e JOIN i USING (run_name, stage, epoch)
  WHERE e.val_auc IS NOT NULL AND i.ok)
SELECT run_name, stage, epoch, val_auc, steps, saved_at FROM c WHERE rn = 1
"""

# The plateau rule as a recursive fold over each run stage's epochs.  Per step,
# from the rate in force L, the best so far B and the bad count K.
_PLATEAU_STEP_SQL = """
  x.val_auc IS NOT NULL AND x.val_auc > x.B * (1 + x.thr) AS better,
  CASE WHEN better THEN x.val_auc ELSE x.B END AS best,
  CASE WHEN better THEN 0 ELSE x.K + 1 END AS bad0,
  bad0 > 3 AS reduced,
  CASE WHEN bad0 > 3 AND x.L - x.L * 0.5 > 1e-8 THEN x.L * 0.5 ELSE x.L END AS next_lr,
  CASE WHEN bad0 > 3 THEN 0 ELSE bad0 END AS bad
"""

DETECT_PLATEAUS_SQL = f"""
WITH RECURSIVE e AS ({LOG_EPOCH_METRICS_SQL}),
c AS ({PARSE_RUN_CONFIGS_SQL}),
h AS (
  SELECT e.run_name, e.stage, e.epoch, e.val_auc, c.lr AS lr0,
         CASE WHEN c.preset = 'pad128_rot60' THEN 1e-4 ELSE 1e-3 END AS thr,
         row_number() OVER (PARTITION BY e.run_name, e.stage ORDER BY e.epoch) AS i
  FROM e JOIN c USING (run_name, stage)),
f AS (
  SELECT x.run_name, x.stage, x.i, x.epoch, x.val_auc, x.thr, x.L AS lr, {_PLATEAU_STEP_SQL}
  FROM (SELECT *, lr0 AS L, CAST('-Infinity' AS DOUBLE) AS B, 0 AS K FROM h WHERE i = 1) x
  UNION ALL
  SELECT x.run_name, x.stage, x.i, x.epoch, x.val_auc, x.thr, x.L AS lr, {_PLATEAU_STEP_SQL}
  FROM (SELECT h.*, f.next_lr AS L, f.best AS B, f.bad AS K
        FROM f JOIN h ON h.run_name = f.run_name AND h.stage = f.stage AND h.i = f.i + 1) x)
SELECT run_name, stage, epoch, val_auc, lr, best, CAST(bad AS INTEGER) AS bad_epochs, reduced, next_lr FROM f
"""

LR_AUDIT_SQL = f"""
WITH p AS ({DETECT_PLATEAUS_SQL}),
s AS (
  SELECT run_name, coalesce(current_stage, 1) AS stage, present_epoch - 1 AS epoch,
         arg_max(present_lr, (written_at, present_lr)) AS saved_lr
  FROM (SELECT DISTINCT * FROM run_state) WHERE present_epoch > 0
  GROUP BY run_name, coalesce(current_stage, 1), present_epoch - 1)
SELECT s.run_name, s.stage, s.epoch, s.saved_lr, p.next_lr AS rule_lr,
       abs(s.saved_lr - p.next_lr) <= 1e-12 AS matches
FROM s JOIN p USING (run_name, stage, epoch)
"""

RESUME_PLAN_SQL = f"""
WITH c AS ({PARSE_RUN_CONFIGS_SQL}),
l AS ({LATEST_RUN_STATE_SQL}),
i AS ({CHECKPOINT_INTEGRITY_SQL}),
cfg AS (
  SELECT run_name, max(stage) AS last_stage, arg_max(epochs, stage) AS last_epochs,
         max(lr) FILTER (WHERE stage = 1) AS lr1, max(weight_decay) FILTER (WHERE stage = 1) AS wd1
  FROM c GROUP BY run_name),
plan AS (
  SELECT cfg.run_name,
         CASE WHEN l.run_name IS NULL THEN 'new'
              WHEN l.stage = cfg.last_stage AND l.next_epoch >= cfg.last_epochs THEN 'finished'
              ELSE 'resume' END AS status,
         CAST(coalesce(l.stage, 1) AS INTEGER) AS stage, CAST(coalesce(l.next_epoch, 0) AS INTEGER) AS next_epoch,
         coalesce(l.next_lr, cfg.lr1) AS lr, coalesce(l.weight_decay, cfg.wd1) AS weight_decay
  FROM cfg LEFT JOIN l USING (run_name)),
k AS (
  SELECT p.run_name, i.stage AS ckpt_stage, i.epoch AS ckpt_epoch,
         row_number() OVER (PARTITION BY p.run_name ORDER BY i.stage DESC, i.epoch DESC) AS rn
  FROM plan p JOIN i ON i.run_name = p.run_name
  WHERE p.status <> 'new' AND len(i.missing) = 0 AND len(i.repeated) = 0 AND i.nan_values = 0
    AND (i.stage < p.stage OR (i.stage = p.stage AND i.epoch < p.next_epoch)))
SELECT plan.*, k.ckpt_stage, k.ckpt_epoch
FROM plan LEFT JOIN (SELECT * FROM k WHERE rn = 1) k USING (run_name)
"""

RESTORE_CHECKPOINT_SQL = f"""
WITH p AS ({RESUME_PLAN_SQL})
SELECT s.run_name, s.stage, s.epoch, s.param, s.shape, s.weights, s.moment1, s.moment2, s.steps
FROM p JOIN param_snapshots s
  ON s.run_name = p.run_name AND s.stage = p.ckpt_stage AND s.epoch = p.ckpt_epoch
WHERE p.status = 'resume'
"""

CLEAN_STEP_LOSSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM loss_steps),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, stage, epoch, split, step
                               ORDER BY logged_at DESC, CASE WHEN CAST(loss AS VARCHAR) = 'nan' THEN 1 ELSE 0 END,
                                        loss) AS rn
  FROM d)
SELECT run_name, stage, epoch, split, step, loss, logged_at FROM r WHERE rn = 1
"""

LOG_STEP_LOSSES_SQL = CLEAN_STEP_LOSSES_SQL

SAMPLE_STEPS_SQL = f"""
WITH c AS ({CLEAN_STEP_LOSSES_SQL})
SELECT run_name, stage, epoch, split, step, loss FROM c WHERE step > 0 AND step % 50 = 0
"""

STEP_LOSS_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_STEP_LOSSES_SQL})
SELECT run_name, stage, epoch, split, CAST(count(*) AS BIGINT) AS n_steps, max(step) AS max_step,
       max(step) - count(*) AS missing_steps,
       CAST(count(*) FILTER (WHERE CAST(loss AS VARCHAR) = 'nan') AS BIGINT) AS n_nan,
       avg(loss) FILTER (WHERE CAST(loss AS VARCHAR) <> 'nan') AS mean_loss,
       max(logged_at) AS last_logged
FROM c GROUP BY run_name, stage, epoch, split
"""

# Passes committed by some saved state: (stage, next epoch) of the state beyond the pass.
COMMITTED_PASS_SQL = """
SELECT DISTINCT p.run_name, p.stage, p.epoch
FROM (SELECT DISTINCT run_name, stage, epoch FROM logit_rows) p
JOIN run_state s ON s.run_name = p.run_name
WHERE coalesce(s.current_stage, 1) > p.stage
   OR (coalesce(s.current_stage, 1) = p.stage AND s.present_epoch > p.epoch)
"""

HARDEST_SAMPLES_SQL = f"""
WITH per_row AS ({BCE_LOSS_PER_ROW_SQL}),
t AS (SELECT * FROM per_row WHERE split = 'Test'),
c AS ({COMMITTED_PASS_SQL}),
target AS (
  SELECT run_name, max_by(stage, stage * 1000000 + epoch) AS stage, max_by(epoch, stage * 1000000 + epoch) AS epoch
  FROM (SELECT DISTINCT t.run_name, t.stage, t.epoch FROM t JOIN c USING (run_name, stage, epoch))
  GROUP BY run_name),
r AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.run_name ORDER BY t.loss DESC, t.sample_id) AS rn
  FROM t JOIN target USING (run_name, stage, epoch))
SELECT run_name, stage, epoch, CAST(rn AS INTEGER) AS rank, sample_id, label, logit, loss
FROM r WHERE rn <= 10
"""

EPOCH_REPORT_SQL = f"""
WITH a AS ({ROC_AUC_SQL}),
l AS ({MEAN_LOSS_SQL}),
m AS (SELECT * FROM a FULL JOIN l USING (run_name, stage, epoch, split)),
e AS (SELECT DISTINCT run_name, stage, epoch FROM logit_rows),
c AS ({COMMITTED_PASS_SQL})
SELECT e.run_name, e.stage, e.epoch,
       max(CASE WHEN m.split = 'Train' THEN m.loss END) AS train_loss,
       max(CASE WHEN m.split = 'Train' THEN m.auc END) AS train_auc,
       max(CASE WHEN m.split = 'Test' THEN m.loss END) AS val_loss,
       max(CASE WHEN m.split = 'Test' THEN m.auc END) AS val_auc,
       CAST(coalesce(max(CASE WHEN m.split = 'Train' THEN m.n END), 0) AS BIGINT) AS n_train,
       CAST(coalesce(max(CASE WHEN m.split = 'Test' THEN m.n END), 0) AS BIGINT) AS n_val,
       bool_or(c.run_name IS NOT NULL) AS committed
FROM e LEFT JOIN m USING (run_name, stage, epoch)
LEFT JOIN c USING (run_name, stage, epoch)
GROUP BY e.run_name, e.stage, e.epoch
"""

RUN_LEADERBOARD_SQL = f"""
WITH r AS ({EPOCH_REPORT_SQL}),
c AS ({PARSE_RUN_CONFIGS_SQL}),
g AS (
  SELECT run_name, stage, epoch, val_auc,
         row_number() OVER (PARTITION BY run_name ORDER BY val_auc DESC, stage, epoch) AS rn,
         count(*) OVER (PARTITION BY run_name) AS epochs
  FROM r WHERE committed AND val_auc IS NOT NULL),
b AS (
  SELECT g.run_name, c.dataset, g.val_auc AS best_val_auc, g.stage AS best_stage, g.epoch AS best_epoch,
         CAST(g.epochs AS BIGINT) AS epochs
  FROM g JOIN c ON c.run_name = g.run_name AND c.stage = 1
  WHERE g.rn = 1)
SELECT *, CAST(rank() OVER (PARTITION BY dataset ORDER BY best_val_auc DESC) AS INTEGER) AS rank FROM b
"""

SWEEP_COMPARISON_SQL = f"""
WITH l AS ({RUN_LEADERBOARD_SQL}),
c AS ({PARSE_RUN_CONFIGS_SQL})
SELECT c.dataset, c.preset, c.lr, c.weight_decay, c.batch_size, CAST(count(*) AS BIGINT) AS n_runs,
       avg(l.best_val_auc) AS mean_best_auc, max(l.best_val_auc) AS max_best_auc,
       arg_min(l.run_name, (-l.best_val_auc, l.run_name)) AS best_run
FROM l JOIN c ON c.run_name = l.run_name AND c.stage = 1
GROUP BY c.dataset, c.preset, c.lr, c.weight_decay, c.batch_size
"""

COMMITTED_EPOCHS_SQL = """
WITH d AS (SELECT DISTINCT * FROM logit_rows),
p AS (
  SELECT run_name, stage, epoch, attempt, CAST(count(*) AS BIGINT) AS n_rows,
         min(scored_at) AS first_scored, max(scored_at) AS last_scored
  FROM d GROUP BY run_name, stage, epoch, attempt),
c AS (
  SELECT p.run_name, p.stage, p.epoch, p.attempt,
         coalesce(bool_or(coalesce(s.current_stage, 1) > p.stage
                          OR (coalesce(s.current_stage, 1) = p.stage AND s.present_epoch > p.epoch)), false)
           AS committed
  FROM p LEFT JOIN run_state s ON s.run_name = p.run_name
  GROUP BY p.run_name, p.stage, p.epoch, p.attempt)
SELECT p.run_name, p.stage, p.epoch, p.attempt, c.committed,
       p.attempt < max(p.attempt) OVER (PARTITION BY p.run_name, p.stage, p.epoch) AS superseded,
       p.n_rows, p.first_scored, p.last_scored
FROM p JOIN c USING (run_name, stage, epoch, attempt)
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run configurations parsed from the launcher submissions."""
    return src.parse_run_configs(_t(spark, data_dir, "job_submissions"))


def parse_run_configs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration rows per run and stage; malformed launches go to a quarantine table."""
    base = work_path(spark, "configs")
    return src.write_run_configs(_t(spark, data_dir, "job_submissions"), f"{base}/configs", f"{base}/quarantine")


def submission_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch and requeue history per run name."""
    return src.submission_history(_t(spark, data_dir, "job_submissions"))


def latest_run_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state a restart of each run would use."""
    return src.latest_run_state(_t(spark, data_dir, "run_state"))


def log_epoch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean epoch metrics stored by run and stage."""
    return src.log_epoch_metrics(_t(spark, data_dir, "epoch_log"), work_path(spark, "epoch_metrics"))


def log_step_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean step losses stored by run."""
    return src.log_step_losses(_t(spark, data_dir, "loss_steps"), work_path(spark, "step_losses"))


def sample_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step losses the trainer reports: every fiftieth step of each pass."""
    return batching.sample_steps(src.clean_step_losses(_t(spark, data_dir, "loss_steps")), 50)


def step_loss_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step counts, gaps, NaN losses and mean loss per pass and split."""
    return ops.step_loss_summary(src.clean_step_losses(_t(spark, data_dir, "loss_steps")))


def committed_epochs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored passes with their commit and supersession status."""
    return ops.committed_epochs(_t(spark, data_dir, "logit_rows"), _t(spark, data_dir, "run_state"))


def epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.epoch_report(_t(spark, data_dir, "logit_rows"), _t(spark, data_dir, "run_state"))


def epoch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch train and validation loss and AUC from stored logits, stored by run."""
    cols = ["run_name", "stage", "epoch", "train_loss", "train_auc", "val_loss", "val_auc", "n_train", "n_val",
            "committed"]
    stored = write_table(epoch_report(spark, data_dir), work_path(spark, "epoch_report"), ["run_name"])
    return stored.select(*cols)


def hardest_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-loss validation samples of each run's latest committed epoch."""
    return ops.hardest_samples(_t(spark, data_dir, "logit_rows"), _t(spark, data_dir, "run_state"), 10)


def run_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked per dataset by best committed validation AUC."""
    return ops.run_leaderboard(epoch_report(spark, data_dir), configs(spark, data_dir))


def sweep_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best validation AUC per hyperparameter setting across runs."""
    cfg = configs(spark, data_dir)
    return ops.sweep_comparison(ops.run_leaderboard(epoch_report(spark, data_dir), cfg), cfg)


def plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.detect_plateaus(src.clean_epoch_metrics(_t(spark, data_dir, "epoch_log")), configs(spark, data_dir))


def detect_plateaus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plateau learning-rate rule replayed over every configured run's validation AUC."""
    return plateaus(spark, data_dir)


def lr_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved learning rates compared with the plateau rule."""
    return ops.lr_audit(_t(spark, data_dir, "run_state"), plateaus(spark, data_dir))


def integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.checkpoint_integrity(_t(spark, data_dir, "param_snapshots"))


def checkpoint_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restorability of every saved checkpoint."""
    return integrity(spark, data_dir)


def best_checkpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the restorable checkpoint with the best logged validation AUC."""
    return ops.best_checkpoint(src.clean_epoch_metrics(_t(spark, data_dir, "epoch_log")), integrity(spark, data_dir))


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = src.latest_run_state(_t(spark, data_dir, "run_state"))
    return ops.resume_plan(configs(spark, data_dir), latest, integrity(spark, data_dir))


def resume_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, resume or skip decision and resume checkpoint for every configured run."""
    return resume_plan(spark, data_dir)


def restore_checkpoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and optimizer moments each resumed run starts from."""
    return ops.restore_checkpoint(resume_plan(spark, data_dir), _t(spark, data_dir, "param_snapshots"))
