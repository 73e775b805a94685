"""Shared helpers: source tables, intermediate tables in the shared folder, Arrow tasks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import work_dir
from riskframe.sources.raw import _fs


# Letters whose lower case has another length in UTF-8; that of the first three is longer, that of the others shorter.
_UNEVEN = "\u0130\u023a\u023e\u1e9e\u2126\u212a\u212b\u2c62\u2c64\u2c6d\u2c6e\u2c6f\u2c70\u2c7e\u2c7f\ua78d\ua7aa\ua7ab\ua7ac\ua7ad\ua7ae\ua7b0\ua7b1\ua7b2\ua7c5\ua7cb\ua7dc"
_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared folder and read it back: later steps neither recompute it nor need its executors."""
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Replaced:
    """A table that every round of a loop writes anew: the version before the last one is removed.

    Only folders that this object has written are removed, and only once a newer version is complete.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.path, self.versions = spark, work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}"), 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the version before, and read it back."""
        self.versions += 1
        df.write.parquet(f"{self.path}/{self.versions}")
        if self.versions > 1:
            fs, old = _fs(self.spark, f"{self.path}/{self.versions - 1}")
            fs.delete(old, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{self.versions}")


def joined_evenly(rows: DataFrame, lookup: DataFrame, key: str, by: str, salts: int = 64) -> DataFrame:
    """``rows`` with the columns of ``lookup`` (one row per key), for keys that may hold a large share of all rows.

    The rows of a key are dealt out by column ``by``; its lookup row is copied only to the places where the key has rows.
    """
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(salts)))
    copies = dealt.select(key, "salt").distinct().join(lookup, key)
    return dealt.join(copies, [key, "salt"], "left").drop("salt")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def folded(text: Column) -> Column:
    """Lower-case UTF-8 bytes of a text in which every byte stays in its place.

    The few letters whose lower case has another length are left as they are.
    """
    text = text.cast("string")
    parts = F.split(text, f"(?<=[{_UNEVEN}])|(?=[{_UNEVEN}])")
    around = F.array_join(F.transform(parts, lambda part: F.when(part.isin(*_UNEVEN), part).otherwise(F.lower(part))), "")
    uneven = F.octet_length(F.lower(text)) != F.octet_length(text)
    for letter in _UNEVEN[:3]:  # lengths can only cancel out where one of these is
        uneven = uneven | F.contains(text, F.lit(letter))
    return F.when(uneven, around).otherwise(F.lower(text)).cast("binary")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow``; workers on the driver's machine find this package where the driver found it."""
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_PARENT)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a binary column holds about ``most`` bytes in each; a longer value stands alone."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        first = total = 0
        for k, size in enumerate(sizes):
            if total + size > most and k > first:
                yield batch.slice(first, k - first)
                first, total = k, 0
            total += size
        if len(sizes) > first:
            yield batch.slice(first)


class Members:
    """A bitmap of fixed size that knows every value of a one-column table, and takes a few others for one.

    It thins out rows before a shuffle; a join after it must settle which of them belong. Whatever the table's size, the
    driver and the tasks hold ``2 ** power`` bits; a table too large for that only thins out less. Values are looked up
    by their xxhash64, or with ``hashed`` as they are.
    """

    def __init__(self, values: DataFrame, power: int = 24, hashed: bool = False) -> None:
        self.mask = (1 << power) - 1
        value = values[values.columns[0]]
        place = ((value if hashed else F.xxhash64(value)).bitwiseAND(F.lit(self.mask)) + 1).alias("place")
        found = values.select(place).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.bits = np.zeros(self.mask // 8 + 1, np.uint8)
        for row in found.toLocalIterator():  # buckets of 32,768 bits
            self.bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the value of each hash may be in the table."""
        place = hashes & self.mask
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
