"""Reading raw tables with their declared schemas.

A raw table is a Parquet file or folder, or headed CSV files, named after the
table. Files are looked up through the Hadoop file system of the session, so
the same code reads local folders and cluster storage alike.

* :func:`read_raw_table` reads one file and conforms it to the declared schema:
  declared columns first with their declared types, extra columns kept after
  them. A column that cannot be read as its declared type fails the read.
* :func:`find_source` looks a table up in ordered locations (full data first,
  then the sample) and fails naming every location when none holds it.
* :func:`read_source` combines the two.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from riskframe.sources.schemas import RAW_SCHEMAS

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


class SourceNotFoundError(FileNotFoundError):
    """No location holds the requested source."""


class SchemaMismatchError(ValueError):
    """A column cannot be read as its declared type."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when the folder does not exist."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def find_source(spark: SparkSession, name: str, locations: Sequence[str]) -> str:
    """Path of table ``name`` in the first location that holds it.

    Inside a location the names ``<name>.parquet``, ``<name>.csv`` and the
    sample names ``<name>_sample.parquet`` and ``<name>_sample.csv`` are
    accepted, compared without regard to case.
    """
    wanted = [f"{name}.parquet", f"{name}.csv", f"{name}_sample.parquet", f"{name}_sample.csv"]
    wanted = [w.lower() for w in wanted]
    for location in locations:
        entries = {n.lower(): n for n in list_names(spark, location)}
        for w in wanted:
            if w in entries:
                return f"{location.rstrip('/')}/{entries[w]}"
    raise SourceNotFoundError(
        f"source '{name}' was found in none of the locations: " + ", ".join(repr(loc) for loc in locations)
    )


def _compatible(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, LongType):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, DoubleType):
        return isinstance(found, (*_INTEGRAL, FloatType))
    if isinstance(declared, StringType):
        return isinstance(found, _INTEGRAL)
    return False


def conform(df: DataFrame, schema: StructType, source: str = "table") -> DataFrame:
    """Declared columns first, cast to their declared types, then the extras."""
    found = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        have = found.get(field.name.lower())
        if have is None:
            raise SchemaMismatchError(f"{source}: declared column '{field.name}' is missing")
        if not _compatible(have.dataType, field.dataType):
            raise SchemaMismatchError(
                f"{source}: column '{field.name}' has type {have.dataType.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{have.name}`").cast(field.dataType).alias(field.name))
    declared = {f.name.lower() for f in schema.fields}
    extras = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in declared]
    return df.select(*cols, *extras)


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files in ``path`` (a file or a folder) by the column names in their first line."""
    fs, jpath = _fs(spark, path)
    found: dict[tuple[str, ...], list[str]] = {}
    for status in fs.listStatus(jpath):
        file = status.getPath()
        if status.isDirectory() or file.getName().startswith(("_", ".")) or not status.getLen():
            continue
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            names = next(csv.reader([reader.readLine().removeprefix("\ufeff")]))
        finally:
            reader.close()
        found.setdefault(tuple(names), []).append(file.toString())
    if not found:
        raise FileNotFoundError(f"no CSV file with a header in {path}")
    return found


def _typed(text: Column, kind: DataType, name: str) -> Column:
    """``text`` as ``kind``; a value that doesn't fit ends the job with an error naming the column."""
    value = text.try_cast(kind)
    problem = F.concat(F.lit(f"column '{name}': '"), text, F.lit(f"' is not a {kind.simpleString()}"))
    return F.when(value.isNotNull() | text.isNull(), value).otherwise(F.raise_error(problem).cast(kind))


def _fitting_types(df: DataFrame, names: list[str]) -> dict[str, str]:
    """The first of bigint, double, boolean, date and timestamp that all values of a text column fit without loss, or string."""
    kinds = ("bigint", "double", "boolean", "date", "timestamp")
    fits = []
    for k, name in enumerate(names):
        text = F.col(f"`{name}`")
        for kind in kinds:
            fit = text.try_cast(kind).isNotNull()
            if kind == "double":
                fit &= F.length(F.regexp_replace(text, "[^0-9]", "")) <= 15
            fits.append(F.bool_and(fit | text.isNull()).alias(f"{kind}_{k}"))
        fits.append(F.count(text).alias(f"n_{k}"))
    row = df.agg(*fits).first()
    return {name: next((kind for kind in kinds if row[f"n_{k}"] and row[f"{kind}_{k}"]), "string") for k, name in enumerate(names)}


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Headed CSV files with the columns of ``schema``, matched by name whatever their case and position in each file.

    An empty field is NULL and ``""`` the empty text; text stays as written. A value that doesn't fit its declared type is
    an error that names the column. Other columns come last, each with a type that fits all its values. Text with line
    breaks keeps Spark from splitting a file; where there is none, ``multi_line=False`` reads large files in parallel.
    """
    declared = {f.name.lower(): f for f in schema.fields}
    parts, extras = [], []
    for header, files in _headers(spark, path).items():
        position = {name.lower(): k for k, name in enumerate(header)}
        missing = [name for name in declared if name not in position]
        if missing:
            raise SchemaMismatchError(f"{files[0]}: declared column '{missing[0]}' is missing")
        rows = (
            spark.read.schema(StructType([StructField(f"c{k}", StringType()) for k in range(len(header))]))
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("nullValue", "\u0000")  # keeps the empty text apart from an empty field
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        typed = [_typed(F.col(f"c{position[f.name.lower()]}"), f.dataType, f.name).alias(f.name) for f in schema.fields]
        others = [name for name in header if name.lower() not in declared]
        extras += [name for name in others if name not in extras]
        parts.append(rows.select(*typed, *[F.col(f"c{header.index(name)}").alias(name) for name in others]))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    kinds = _fitting_types(df, extras) if extras else {}
    return df.select(*schema.names, *[F.col(f"`{name}`").cast(kinds[name]).alias(name) for name in extras])


def read_raw_table(spark: SparkSession, path: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table file (Parquet or CSV) with the declared schema of ``name``."""
    schema = schema or RAW_SCHEMAS[name]
    if path.lower().endswith(".csv"):
        return read_csv_table(spark, path, schema)
    return conform(spark.read.parquet(path), schema, path)


def read_source(spark: SparkSession, name: str, locations: Sequence[str]) -> DataFrame:
    """Table ``name`` from the first location that holds it, with its declared schema."""
    return read_raw_table(spark, find_source(spark, name, locations), name)


def default_locations(root: str) -> list[str]:
    """Full data directly in ``root``, samples in ``root/sample``."""
    return [root, f"{root.rstrip('/')}/sample"]
