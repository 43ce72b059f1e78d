"""Loading jobs: named tables, month reloads and exactly-once incremental ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import loading
from farebox.sources.tables import read_table


def _distinct_fares(spark, tables_dir):
    return read_table(spark, tables_dir, "trip_fare").dropDuplicates(["src_file", "line_no"])


def test_incremental_ingest_is_exactly_once(spark, sf0001, scratch):
    source = read_table(spark, sf0001, "trip_fare")
    files = sorted(r[0] for r in source.select("src_file").distinct().collect())
    table = f"{scratch}/fares"
    first = loading.ingest_new_files(spark, source.where(F.col("src_file").isin(files[:5])), table)
    assert first == files[:5]
    # A run that stopped after writing rows but before logging them leaves an orphan folder.
    orphan = source.where(F.col("src_file") == files[6]).withColumn("file_month", F.lit(0))
    orphan.select(*loading.INGEST_COLUMNS).write.parquet(f"{table}/data/run=stopped")
    second = loading.ingest_new_files(spark, source, table)
    assert second == files[5:]
    assert loading.ingest_new_files(spark, source, table) == []
    got = loading.read_ingested(spark, table)
    assert got.count() == _distinct_fares(spark, sf0001).count()
    assert got.select("src_file", "line_no").distinct().count() == got.count()


def test_month_reload_is_idempotent(spark, sf0001, scratch):
    trips = read_table(spark, sf0001, "trip_data")
    path = f"{scratch}/trips"
    for month in range(1, 13):
        loading.reload_month(trips, path, month)
    before = sorted(map(tuple, spark.read.parquet(path).collect()))
    # Reloading every month in one pass leaves the same table.
    loading.reload_months(trips, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before
    loading.reload_month(trips, path, 3)
    loading.reload_month(trips, path, 3)
    after = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert before == after
    assert len(after) == trips.dropDuplicates(["src_file", "line_no"]).count()
