"""Watching running trainings for plateaus, with the epochs of every run kept as streaming state."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heplens.operators.runs import plateau_threshold
from heplens.session import prepare_python_udfs
from heplens.sources.tables import stage_table
from heplens.streaming.jobs import run_stream
from heplens.streaming.sinks import upsert_partitions

PATIENCE, FACTOR, LEAST_CHANGE = 3, 0.5, 1e-8
RESULT = ("run_name string, stage int, epochs bigint, last_epoch int, best double, best_epoch int, bad_epochs int, "
          "reduced_after array<int>, next_lr double")
COLUMNS = [c.split()[0] for c in RESULT.split(", ")]
# The record that counts for each logged epoch.  Of an epoch's records the greatest in this order does.
ORDER = ["logged_at", "run_id", "train_auc", "val_auc", "train_loss", "val_loss"]
STATE = ("epochs array<int>, logged_at array<bigint>, run_id array<string>, train_auc array<double>, "
         "val_auc array<double>, train_loss array<double>, val_loss array<double>")


def judge(history: Iterable[tuple[int, float | None]], lr: float, threshold: float) -> tuple:
    """Replay the plateau rule over (epoch, validation AUC): best, its epoch, bad epochs, reductions and next rate."""
    best, best_epoch, bad, reduced = float("-inf"), None, 0, []
    for epoch, auc in history:
        if auc is not None and auc > best * (1 + threshold):
            best, best_epoch, bad = auc, epoch, 0
            continue
        bad += 1
        if bad > PATIENCE:
            bad = 0
            reduced.append(epoch)
            if lr - lr * FACTOR > LEAST_CHANGE:
                lr *= FACTOR
    return best, best_epoch, bad, reduced, lr


def _sortable(record: tuple) -> tuple:
    """Nulls come before all values."""
    return tuple((value is not None, value) if value is not None else (False,) for value in record)


def _update_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a run's new records, late and repeated ones included, and judge all its epochs anew."""
    kept = {epoch: record for epoch, *record in zip(*state.get)} if state.exists else {}
    for batch in batches:
        for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
            record = [getattr(row, name) for name in ORDER]
            if row.epoch not in kept or _sortable(record) > _sortable(kept[row.epoch]):
                kept[row.epoch] = record
        lr, threshold = float(row.lr), float(row.threshold)
    epochs = sorted(kept)
    state.update((epochs, *map(list, zip(*(kept[e] for e in epochs)))))
    best, best_epoch, bad, reduced, next_lr = judge(((e, kept[e][ORDER.index("val_auc")]) for e in epochs), lr, threshold)
    yield pd.DataFrame([(*key, len(epochs), epochs[-1], best, best_epoch, bad, reduced, next_lr)],
                       columns=COLUMNS).astype({"best_epoch": "Int32"})


def plateau_watch(stream: DataFrame, configs: DataFrame, base_path: str, checkpoint: str) -> DataFrame:
    """Keep one row per configured run and stage current as its epoch records arrive.

    Tells how many epochs are logged, the best validation AUC and its epoch, the epochs since without a better one, and
    after which epochs the rate is due to be lowered.  Each run's epochs are Spark's streaming state, a few numbers
    each, so a late or repeated record corrects earlier results without reading the log again.  The final table does
    not depend on the order of arrival; a restart goes on from ``checkpoint``.
    """
    prepare_python_udfs(stream.sparkSession)
    known = stage_table(configs.select("run_name", "stage", "lr", plateau_threshold().alias("threshold")), "configs")
    moment = F.unix_micros(F.col("logged_at").cast("timestamp")).alias("logged_at")
    records = stream.select("run_name", "stage", "epoch", moment, *ORDER[1:]).join(known, ["run_name", "stage"])
    judged = records.groupBy("run_name", "stage").applyInPandasWithState(
        _update_run, RESULT, STATE, "update", GroupStateTimeout.NoTimeout)

    def newest(rows: DataFrame) -> DataFrame:
        """A run's state only grows, but a batch may come again, so the row of this batch replaces the stored one."""
        return rows.groupBy("run_name", "stage").agg(
            F.max_by(F.struct(*COLUMNS[2:], "batch"), "batch").alias("r")).select("run_name", "stage", "r.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            upsert_partitions(batch.withColumn("batch", F.lit(batch_id)), f"{base_path}/runs", ["run_name"], newest, batch_id)

    run_stream(judged, handle, checkpoint, output_mode="update")
    return stream.sparkSession.read.schema(f"{RESULT}, batch int").parquet(f"{base_path}/runs").select(*COLUMNS)

