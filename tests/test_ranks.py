"""Rank selection against Spark's exact percentile, on values that need every pass."""

from __future__ import annotations

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskframe.operators.ranks import SHIFTS, _bucket_totals, _by_column, exact_quantiles, grouped_quantiles, ordered_bits


def test_bits_keep_the_order_of_doubles():
    values = np.array([-math.inf, -1e300, -2.5, -5e-324, -0.0, 0.0, 5e-324, 1.0, np.nextafter(1.0, 2.0), 1e300, math.inf, math.nan])
    bits = ordered_bits(values)
    assert (np.diff(bits) >= 0).all() and bits[4] == bits[5] and (np.diff(bits)[[0, 1, 2, 3, 5, 6, 7, 8, 9, 10]] > 0).all()


def test_quantiles_equal_percentile(spark):
    rnd = np.random.default_rng(1)
    n = 5000
    close = 1.0 + rnd.integers(0, 400, n) * 2.0**-52  # differ in the last bits only
    columns = [rnd.normal(size=n) * 1e6, rnd.integers(-3, 4, n).astype(float), close, np.where(rnd.random(n) < 0.9, 0.0, -rnd.random(n)), rnd.random(n)]
    rows = [tuple(None if (i + j) % 11 == 0 else float(c[i]) for j, c in enumerate(columns)) + (None, 7) for i in range(n)]
    names = ["wide", "few", "close", "zeros", "unit", "empty", "same"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names[:-1]) + ", same int").repartition(5)
    probs = [0.0, 0.05, 0.25, 1 / 3, 0.5, 0.75, 0.999, 1.0]
    want = df.agg(*[F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, probs))).alias(c) for c in names]).first().asDict()
    assert exact_quantiles(df, names, probs) == want


def test_grouped_quantiles_equal_percentile(spark):
    rows = [("ab"[i % 2], None if i % 7 == 0 else i**1.5) for i in range(999)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    want = {r.g: r.q for r in df.where("g IS NOT NULL").groupBy("g").agg(F.percentile("v", F.array(F.lit(0.1), F.lit(0.5))).alias("q")).collect()}
    assert grouped_quantiles(df, "g", "v", ["a", "b", "c"], [0.1, 0.5]) == {**want, "c": None}


def test_quantiles_of_an_empty_table(spark):
    assert exact_quantiles(spark.createDataFrame([], "a double"), ["a"], [0.5]) == {"a": None}


def test_tasks_count_many_batches_at_a_time(spark):
    rows = Mock()
    _bucket_totals(rows, _by_column, SHIFTS[0], None)
    count = rows.mapInArrow.call_args.args[0]
    batches = [pa.record_batch({"a": [1.0 + k / 2**30, None]}) for k in range(100)]
    assert [batch.to_pylist() for batch in count(iter(batches))] == [[{"item": 0, "bucket": 0x3FF0000000000000 >> SHIFTS[0], "n": 100, "low": 1.0, "high": 1.0 + 99 / 2**30}]]
