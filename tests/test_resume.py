"""Resuming from the stored tables: an interrupted run keeps its plateau counters.

The tables are made up for the test: one run whose validation AUC stopped improving after its first epoch.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from heplens.plans import model_jobs, run_jobs
from heplens.sources.tables import SCHEMAS

START = datetime(2026, 2, 1)
AUCS = [0.9, 0.8, 0.7, 0.6]  # three bad epochs


def write_run(spark, folder: str, checkpoint_epochs: list[int], rate: float = 1e-3) -> None:
    tables = {
        "job_submissions": [(1, "a.sh", "ML_Tau/Models/coat_perl/trainer.py", "10 1e-3 0.05 A1 64", "regular", 12, START)],
        "run_state": [("A1", "id", 10, rate, 0.05, e + 1, int(e == 0), None, START + timedelta(hours=e))
                      for e in range(len(AUCS))],
        "epoch_log": [("A1", "id", 1, e, 0.9, auc, 0.3, 0.4, START + timedelta(hours=e)) for e, auc in enumerate(AUCS)],
        "param_snapshots": [("A1", 1, e, name, [len(w)], w, [0.0] * len(w), [0.0] * len(w), e + 1, START)
                            for e in checkpoint_epochs
                            for name, w in (("stem.weight", [1.0] * 12), ("head.weight", [1.0] * 4), ("head.bias", [0.0]))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_older_checkpoint_takes_the_counters_of_its_own_epoch(spark, scratch):
    write_run(spark, scratch, [0, 1], rate=5e-4)
    resumed = model_jobs._saved_states(spark, scratch, run_jobs.configs(spark, scratch))["A1"]
    assert (resumed.next_epoch, resumed.best, resumed.bad, resumed.lr) == (2, 0.9, 1, 1e-3)
