"""Stored tables and file sinks.

:class:`TableStore` keeps named tables as Parquet folders below one root. A
write goes to a new version folder and becomes visible only when a commit
marker for it exists, so replacing a table is all or nothing: a failed write
leaves the previous version readable, and a reader never sees a mix.
Superseded versions are left in place; removing them is a retention decision
for whoever owns the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.raw import _fs, list_names, path_exists

_COMMITTED = "_committed"


class TableStore:
    """Named, versioned Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        versions = sorted(list_names(self.spark, f"{self._table_dir(name)}/{_COMMITTED}"))
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"stored table '{name}' does not exist below {self.root}")
        return f"{self._table_dir(name)}/{version}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` as a whole with the rows of ``df``; returns the stored table."""
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self._table_dir(name)}/{version}"
        df.write.mode("errorifexists").parquet(target)
        fs, marker = _fs(self.spark, f"{self._table_dir(name)}/{_COMMITTED}/{version}")
        fs.create(marker, False).close()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder.

    NULL is an empty field; text holding the delimiter, a quote or a line break
    is quoted, with quotes doubled; leading and trailing white space is kept.
    Doubles are written in their shortest exact
    form, so reading back with the same schema gives the same values.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a known schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        # An unquoted empty field is NULL and a quoted one ("") the empty text; naming U+0000, which
        # real text does not hold, as the NULL marker keeps the reader from merging the two.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


__all__ = ["TableStore", "write_csv", "read_csv", "path_exists"]
