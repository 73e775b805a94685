"""Sources and sinks: CSV round trip, declared-schema reads, location fallback, stored tables."""

from __future__ import annotations

import tempfile

import pytest
from frames import rows_of

from pyspark.sql.types import StructType

from riskframe.sources.raw import SourceNotFoundError, read_csv_table, read_raw_table, read_source
from riskframe.sources.tables import TableStore, read_csv, write_csv


def test_csv_round_trip_keeps_awkward_text_and_doubles(spark):
    # Made-up rows for the test: text with a delimiter, quotes, a line break, edge spaces, empty and NULL.
    rows = [
        (1, "a,b", 0.1 + 0.2),
        (2, 'say "hi"', 1e-300),
        (3, "two\nlines", -0.0),
        (4, " padded ", 123456789.123456789),
        (5, "", None),
        (6, None, 2.5),
    ]
    df = spark.createDataFrame(rows, "k long, t string, x double")
    path = tempfile.mkdtemp(prefix="riskframe-csv-test-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert rows_of(back, 17) == rows_of(df, 17)


def test_csv_source_reads_declared_types_and_keeps_status_text(spark):
    folder = tempfile.mkdtemp(prefix="riskframe-src-test-")
    with open(f"{folder}/bureau_balance.csv", "w") as fh:
        fh.write("SK_ID_BUREAU,MONTHS_BALANCE,STATUS,EXTRA\n1,-1,0,x\n1,-2,1,y\n2,0,,z\n")
    df = read_source(spark, "bureau_balance", [f"{folder}/missing", folder])
    assert df.schema["status"].dataType.simpleString() == "string"
    assert df.schema["months_balance"].dataType.simpleString() == "bigint"
    assert [r["status"] for r in df.orderBy("sk_id_bureau", "months_balance").collect()] == ["1", "0", None]
    assert "extra" in [c.lower() for c in df.columns]


def test_csv_files_are_matched_by_name_and_keep_text_as_written(spark, tmp_path):
    # Made-up files for the test: columns in another order and case, awkward texts, unlisted columns.
    (tmp_path / "1.csv").write_text('ID,Job,AMOUNT,Code,Long\n1,"",0.30000000000000004,007,12345678901234567\n2,,,8,\n3," NA ",1e-300,9,1\n')
    (tmp_path / "2.csv").write_text('job,EXTRA,amount,id\n"two\nlines, ""quoted""",2024-01-31,5,9007199254740993\n0012,,-0.5,4\n')
    (tmp_path / "_SUCCESS").write_text("")
    df = read_csv_table(spark, str(tmp_path), StructType.fromDDL("id long, job string, amount double"))
    assert [(n, t) for n, t in df.dtypes[:3]] == [("id", "bigint"), ("job", "string"), ("amount", "double")]
    assert dict(df.dtypes[3:]) == {"Code": "bigint", "Long": "bigint", "EXTRA": "date"}
    got = {r.id: (r.job, r.amount) for r in df.collect()}
    assert got == {1: ("", 0.1 + 0.2), 2: (None, None), 3: (" NA ", 1e-300), 9007199254740993: ('two\nlines, "quoted"', 5.0), 4: ("0012", -0.5)}


def test_csv_value_of_another_type_fails_naming_the_column(spark, tmp_path):
    (tmp_path / "x.csv").write_text("id,amount\n1,2.5\nx7,1\n")
    with pytest.raises(Exception, match="column 'id': 'x7' is not a bigint"):
        read_csv_table(spark, str(tmp_path), StructType.fromDDL("id long, amount double")).collect()


def test_source_fallback_fails_naming_both_locations(spark):
    a, b = tempfile.mkdtemp(), tempfile.mkdtemp()
    with pytest.raises(SourceNotFoundError) as err:
        read_source(spark, "bureau", [a, b])
    assert a in str(err.value) and b in str(err.value)


def test_wrong_type_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="riskframe-src-test-")
    spark.createDataFrame([("x", 1)], "sk_id_bureau string, months_balance long").write.parquet(f"{folder}/bb")
    with pytest.raises(Exception):
        read_raw_table(spark, f"{folder}/bb", "bureau_balance").collect()


def test_table_store_replaces_whole_and_ignores_uncommitted(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="riskframe-store-test-"))
    store.write("t", spark.range(3))
    first = store.current_version("t")
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5 and store.current_version("t") > first
    spark.range(7).write.parquet(f"{store.root}/t/v99999999999999999999-partial")
    assert store.read("t").count() == 5


def test_ingest_skips_stored_tables_on_rerun(spark, odd):
    from riskframe.sources.ingest import ingest_raw_tables
    from riskframe.sources.raw import default_locations

    store = TableStore(spark, tempfile.mkdtemp(prefix="riskframe-ingest-test-"))
    first = {r["table_name"]: (r["row_count"], r["loaded"]) for r in
             ingest_raw_tables(spark, default_locations(odd), store).collect()}
    assert len(first) == 8 and all(loaded for _, loaded in first.values())
    versions = {name: store.current_version(name) for name in first}
    second = {r["table_name"]: (r["row_count"], r["loaded"]) for r in
              ingest_raw_tables(spark, default_locations(odd), store).collect()}
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()}
    assert not any(loaded for _, loaded in second.values())
    assert {name: store.current_version(name) for name in first} == versions
    raw_bureau = read_source(spark, "bureau", default_locations(odd))
    assert first["bureau"][0] == raw_bureau.count()
