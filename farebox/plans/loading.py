"""Loading trip and fare lines into tables: full, per month, and incremental."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.common import output_folder
from farebox.schemas import TRIP_DATA, TRIP_DATA_LINES, TRIP_FARE_LINES, TRIP_FARE_FIELDS, check_schema
from farebox.operators.positions import number_lines_in_file_order
from farebox.plans.outputs import load_table, save_intermediate
from farebox.session import new_folder, remove_folder
from farebox.sources.tables import distinct_lines, read_table, with_file_month
from farebox.sources.text import scan_trip_data, scan_trip_fare


def load_trip_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load trip and fare lines into named tables ``trip_data`` and ``trip_fare``.

    Both schemas are checked before writing; copies of a line load once;
    nothing else is filtered.  Each table gets ``file_month`` and is stored
    partitioned by it.  Returns the loaded fare table; the rows loaded per
    file (:func:`load_report`) are saved next to the tables.
    """
    base = output_folder(spark, "load_trip_tables", tables_dir)
    trips = read_table(spark, tables_dir, "trip_data")
    fares = read_table(spark, tables_dir, "trip_fare")
    check_schema(trips.schema, TRIP_DATA_LINES, "trip_data")
    check_schema(fares.schema, TRIP_FARE_LINES, "trip_fare")
    load_table(with_file_month(distinct_lines(trips)), "trip_data", f"{base}/trip_data",
               partition_by=["file_month"])
    loaded = load_table(with_file_month(distinct_lines(fares)), "trip_fare",
                        f"{base}/trip_fare", partition_by=["file_month"])
    load_report(spark).write.mode("overwrite").parquet(f"{base}/report")
    columns = [f.name for f in TRIP_FARE_FIELDS] + ["src_file", "line_no", "file_month"]
    return loaded.select(*columns)


def load_report(spark: SparkSession) -> DataFrame:
    """Rows loaded per file of the named tables: ``kind, src_file, n_rows``."""
    def per_file(kind: str, name: str) -> DataFrame:
        return (spark.table(name).groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(kind).alias("kind"), "src_file", "n_rows"))
    return per_file("trip", "trip_data").unionByName(per_file("fare", "trip_fare"))


#: Stands for null in no delivered file: only a field without any character is null there.
NO_NULL_TEXT = "\x00"


def path_below(folder: str, file_uri: F.Column) -> F.Column:
    """The path of a file below ``folder``, from its URI (where special characters are written as %XX)."""
    local = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder.rstrip("/")) + "/"
    path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.locate(local, path) + len(local), F.length(path))


def load_delivered_files(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Load the comma-delimited trip and fare files below ``folder`` and return the trip lines.

    The named tables ``delivered_trips`` and ``delivered_fares`` are replaced.
    Each line carries ``src_file`` (its file's path below ``folder``),
    ``row_no`` (its place among the file's data lines, however the file was
    split for reading) and ``file_month``.  Every field keeps its value: null
    and empty text, outer spaces, separators and quotes.  Saved data goes to
    new folders below ``work``.
    """
    loaded = {}
    for name, scan in (("delivered_trips", scan_trip_data), ("delivered_fares", scan_trip_fare)):
        scanned = scan(spark, folder, null_text=NO_NULL_TEXT).drop("src_file", "file_month")
        scan_folder = new_folder(f"{work}/{name}_scan")
        rows = number_lines_in_file_order(scanned, scan_folder, lambda files: with_file_month(
            files.withColumn("src_file", path_below(folder, F.col("src_file")))))
        loaded[name] = load_table(rows.select("src_file", F.col("line_no").alias("row_no"), "file_month", *scanned.columns),
                                  name, f"{work}/{name}", partition_by=["file_month"])
        remove_folder(spark, scan_folder)
    return loaded["delivered_trips"].select("src_file", "row_no", "file_month", *TRIP_DATA.names)


TRIP_TABLE_COLUMNS = ["src_file", "line_no", "file_month", "medallion", "hack_license",
                      "vendor_id", "pickup_datetime", "trip_time_in_secs"]


def reload_months(trips: DataFrame, table_path: str, months: list[int] | None = None) -> None:
    """Replace the given months (default: every month in ``trips``) of the trip table.

    One pass over ``trips``: dynamic partition overwrite replaces exactly the
    month folders that receive rows, and only when the write commits, so
    other months are untouched and a rerun or a run after a stop leaves the
    same table.  A given month that has no rows any more is emptied.
    """
    rows = with_file_month(distinct_lines(trips))
    if months is not None:
        rows = rows.where(F.col("file_month").isin(list(months)))
    (rows.select(*TRIP_TABLE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_month").parquet(table_path))
    if months is not None:
        filled = {r[0] for r in rows.select("file_month").distinct().collect()}
        for month in set(months) - filled:  # at most twelve
            (rows.select(*TRIP_TABLE_COLUMNS).drop("file_month").limit(0).write.mode("overwrite")
             .parquet(f"{table_path}/file_month={month}"))


def reload_month(trips: DataFrame, table_path: str, month: int) -> None:
    """Replace month ``month`` of the month-partitioned trip table with ``trips``' rows."""
    reload_months(trips, table_path, [month])


def month_partition_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every month of trip files into the month-partitioned trip table.

    All months are reloaded in one pass over the trip lines, which leaves the
    same table as reloading them one at a time.
    """
    path = f"{output_folder(spark, 'month_partition_reload', tables_dir)}/trip_data"
    reload_months(read_table(spark, tables_dir, "trip_data"), path, list(range(1, 13)))
    return save_intermediate(spark.read.parquet(path).select(*TRIP_TABLE_COLUMNS), f"{path}_read")


INGEST_COLUMNS = ["src_file", "line_no", "file_month", "medallion", "hack_license", "vendor_id",
                  "pickup_datetime", "tolls_amount", "total_amount"]


def ingest_new_files(spark: SparkSession, source: DataFrame, table_path: str) -> list[str]:
    """Append the lines of files not yet loaded into the table at ``table_path``.

    Each run writes its rows below ``data/run=<id>`` and then appends the
    names of the files it loaded, with its run id, to the ``_loaded`` log.
    The log is the commit point: rows of a run that stopped before logging
    are never read, and its files are loaded again by the next run.  Returns
    the files this run loaded.
    """
    log = f"{table_path}/_loaded"
    try:
        loaded = spark.read.parquet(log).select("src_file").distinct()
    except AnalysisException:
        loaded = None
    files = source.select("src_file").distinct()
    if loaded is not None:
        files = files.join(loaded, "src_file", "left_anti")
    new_files = sorted(r[0] for r in files.collect())
    if not new_files:
        return []
    run_id = uuid.uuid4().hex
    rows = (with_file_month(distinct_lines(source.join(files, "src_file", "left_semi")))
            .select(*INGEST_COLUMNS))
    rows.write.mode("append").partitionBy("file_month").parquet(f"{table_path}/data/run={run_id}")
    spark.createDataFrame([(f, run_id) for f in new_files], "src_file string, run string") \
        .write.mode("append").parquet(log)
    return new_files


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an ingested table (runs listed in its log).

    The run list has one entry per ingest run, so it stays small.
    """
    try:
        committed = spark.read.parquet(f"{table_path}/_loaded")
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in [("src_file", "string"), ("line_no", "bigint"),
                                    ("file_month", "int"), ("medallion", "string"),
                                    ("hack_license", "string"), ("vendor_id", "string"),
                                    ("pickup_datetime", "timestamp_ntz"),
                                    ("tolls_amount", "decimal(10,2)"),
                                    ("total_amount", "decimal(10,2)")]))
    # Only folders of committed runs are read; a stopped run's folder is never listed.
    runs = sorted(r[0] for r in committed.select("run").distinct().collect())
    data = (spark.read.option("basePath", f"{table_path}/data")
            .parquet(*[f"{table_path}/data/run={run}" for run in runs]))
    return data.join(committed, ["src_file", "run"], "left_semi").select(*INGEST_COLUMNS)


def incremental_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the fare table up to date with every fare file, each loaded once."""
    path = f"{output_folder(spark, 'incremental_file_ingest', tables_dir)}/trip_fare"
    ingest_new_files(spark, read_table(spark, tables_dir, "trip_fare"), path)
    return read_ingested(spark, path)
