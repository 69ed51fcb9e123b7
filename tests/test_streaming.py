"""Streaming jobs end equal to the batch computation, whatever the arrival order, and survive restarts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from heplens.sources.runs import clean_step_losses
from heplens.sources.tables import read_table
from heplens.streaming import plateaus


def split_into_files(data_dir, table, out_dir, parts, seed, start=0):
    """Write the raw table as ``parts`` shuffled files, as if rows arrived out of order in batches."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(t.num_rows)
    os.makedirs(out_dir, exist_ok=True)
    for i, chunk in enumerate(np.array_split(order, parts)):
        pq.write_table(t.take(chunk), os.path.join(out_dir, f"part-{start + i:04d}.parquet"))
    return t.num_rows


def canon(rows):
    return sorted(str(tuple(r)) for r in rows)


def test_plateau_rule_names_the_epochs_of_reductions():
    history = list(enumerate([0.5, None, 0.5, 0.4, 0.5, 0.6, 0.6, 0.6, 0.6, 0.6]))
    assert plateaus.judge(history, 1e-3, 1e-3) == (0.6, 5, 0, [4, 9], 2.5e-4)
    assert plateaus.judge([(0, None)], 1e-3, 1e-3) == (float("-inf"), None, 1, [], 1e-3)
