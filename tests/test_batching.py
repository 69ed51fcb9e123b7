"""Epoch order and batching: exact ranks, partition independence and golden batch cuts."""

from __future__ import annotations

from pyspark.sql import functions as F

from heplens.functions.columns import uniform_draw


def samples(spark, n, split="Train", dataset="Tau"):
    return spark.createDataFrame([(dataset, split, f"{split}/0/{i:08d}.png") for i in range(n)],
                                 "dataset string, split string, sample_id string")


def test_draw_golden(spark):
    got = spark.range(1).select(uniform_draw(42, 1, 0, F.lit("7"), "hflip")).collect()[0][0]
    assert got == 2405816725 / 2 ** 32
