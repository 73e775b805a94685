"""Loading the raw sources into stored tables, restartably."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from riskframe.sources.raw import read_source
from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.tables import TableStore

INGEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("loaded", BooleanType(), False),
    ]
)


def ingest_raw_tables(
    spark: SparkSession,
    locations: Sequence[str],
    store: TableStore,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Store every source under its own name, skipping sources already stored.

    Each source is read from the first of ``locations`` that holds it, with
    its declared schema, and written whole. A table already in ``store`` is not
    read again, so a rerun after a stop finishes the rest and leaves the
    finished ones as they are. Returns one row per source with the stored row
    count and whether this run loaded it.
    """
    report = []
    for name in tables:
        loaded = False
        if not store.exists(name):
            store.write(name, read_source(spark, name, locations))
            loaded = True
        report.append((name, store.read(name).count(), loaded))
    return spark.createDataFrame(report, INGEST_SCHEMA)
