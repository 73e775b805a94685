"""Jobs over the raw tables: loading, checking, rolling up and the wide table.

Every job takes a session and ``root``, the folder that holds the raw tables
(full data directly in it, samples in ``root/sample``). Stored tables go below
the session's shared folder, in a subfolder named after ``root`` so that two
inputs never share stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import rollups as R
from riskframe.operators.quality import check_raw_tables as _check_raw_tables
from riskframe.session import source_key, work_dir
from riskframe.sources.ingest import ingest_raw_tables as _ingest
from riskframe.sources.raw import default_locations, read_source
from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.tables import TableStore, read_csv, write_csv

HISTORY_TABLES = (
    "application_train",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, name, default_locations(root))


def raw_tables(spark: SparkSession, root: str, names=HISTORY_TABLES) -> dict[str, DataFrame]:
    return {n: raw(spark, root, n) for n in names}


def store_for(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, work_dir(spark, "tables", source_key(root)))


def wide_table(spark: SparkSession, root: str, applications: str = "application_train") -> DataFrame:
    """The applicant wide table, computed lazily from the raw tables."""
    names = tuple(dict.fromkeys((*HISTORY_TABLES, applications)))
    return R.wide_table_from_tables(raw_tables(spark, root, names), applications)


# -- loading and checking -------------------------------------------------------


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the eight sources under their names; a rerun skips stored ones."""
    return _ingest(spark, default_locations(root), store_for(spark, root))


def scan_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """``bureau_balance`` as stored, with its declared schema (status stays text)."""
    return raw(spark, root, "bureau_balance")


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """``application_train`` from the full-data location, else from the sample one."""
    return raw(spark, root, "application_train")


def check_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, NULL keys, repeated keys and rows, and orphans of the raw tables."""
    return _check_raw_tables({n: raw(spark, root, n) for n in RAW_TABLES})


# -- rollups ------------------------------------------------------------------


def bureau_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.bureau_status_rollup(raw(spark, root, "bureau_balance"))


def bureau_history_join(spark: SparkSession, root: str) -> DataFrame:
    status = R.bureau_status_rollup(raw(spark, root, "bureau_balance"))
    return R.bureau_history_join(raw(spark, root, "bureau"), status)


def bureau_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.bureau_rollup(bureau_history_join(spark, root))


def card_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.card_rollup(raw(spark, root, "credit_card_balance"))


def previous_application_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.previous_application_rollup(raw(spark, root, "previous_application"))


def installment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.installment_rollup(raw(spark, root, "installments_payments"))


def pos_cash_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.pos_cash_rollup(raw(spark, root, "pos_cash_balance"))


def application_features(spark: SparkSession, root: str) -> DataFrame:
    return R.application_features(raw(spark, root, "application_train"))


def default_rate_by_bureau_history(spark: SparkSession, root: str) -> DataFrame:
    return R.default_rate_by_bureau_history(raw(spark, root, "application_train"), bureau_rollup(spark, root))


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the per-loan status rollup as ``agg_bureau_balance``, replacing it whole."""
    return store_for(spark, root).write("agg_bureau_balance", bureau_status_rollup(spark, root))


def build_applicant_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Store every rollup, then build, store and export the wide table.

    The stored rollups are joined, so the wide table's plan starts from
    Parquet scans instead of repeating the history aggregations; the stored
    wide table is returned.
    """
    store = store_for(spark, root)
    tables = raw_tables(spark, root)
    stored = R.history_rollups(tables, store.write)
    wide = R.applicant_wide_table(
        R.application_features(tables["application_train"]),
        stored["agg_bureau"],
        stored["agg_previous_application"],
        stored["agg_pos_cash_balance"],
        stored["agg_installments_payments"],
        stored["agg_credit_card_balance"],
    )
    result = store.write("applicant_wide_table", wide)
    export_dir = work_dir(spark, "exports", source_key(root), store.current_version("applicant_wide_table"))
    write_csv(result, export_dir)
    return result


def export_wide_table_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide table as a headed CSV folder and read it back with its schema."""
    wide = wide_table(spark, root)
    store = store_for(spark, root)
    folder = store.write("applicant_wide_table_export", wide)
    path = work_dir(spark, "exports", source_key(root), "csv-" + store.current_version("applicant_wide_table_export"))
    write_csv(folder, path)
    return read_csv(spark, path, folder.schema)


def select_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns of the wide table by role, from its schema alone."""
    from riskframe.operators.profiling import select_by_role as _roles

    return _roles(spark, wide_table(spark, root))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "DataFrame", "SparkSession"}]
