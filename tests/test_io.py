"""Sources and sinks: nested JSON documents, staged JSON Lines and CSV, and the day export."""

import os

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.documents import departures_in_files
from tarmac.plans import departures
from tarmac.sources.files import read_departure_documents, read_stage, write_stage
from tarmac.sources.tables import read_table


def test_landed_files_give_the_departures_of_the_table(spark, small, scratch):
    table = spark.read.parquet(os.path.join(small, "departure_documents.parquet"))
    for r in table.filter("body IS NOT NULL").collect():
        path = os.path.join(scratch, "landed", r.file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(r.body)
    landed = read_departure_documents(spark, os.path.join(scratch, "landed"))
    assert landed.select("file", "feed", "site", "flight_date", "body").exceptAll(table.select("file", "feed", "site", "flight_date", "body")).isEmpty()
    sites = read_table(spark, small, "sites")
    columns = [c for c in departures_in_files(table, sites).columns if c != "landed_at"]
    got, want = (departures_in_files(d, sites).select(columns) for d in (landed, table))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()


def test_stage_round_trips(spark, small, scratch):
    flat = departures.flatten_archive_departures(spark, small)
    for fmt in ("json", "csv"):
        path = os.path.join(scratch, fmt)
        write_stage(flat, path, fmt, by=["flight_date"])
        back = read_stage(spark, path, fmt, schemas.FLAT_ARCHIVE).select(*flat.columns)
        assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0


def test_export_replaces_only_written_days(spark, small, scratch):
    out = os.path.join(scratch, "export")
    counts = {r.flight_date: r.rows for r in departures.export_flat_departures(spark, small, out).collect()}
    flat = departures.flatten_archive_departures(spark, small)
    assert counts == {r.flight_date: r["count"] for r in flat.groupBy("flight_date").count().collect()}
    one_day = sorted(counts)[0]
    write = flat.filter(F.col("flight_date") == one_day).limit(1)
    write_stage(write, out, "json", by=["flight_date"])
    back = read_stage(spark, out, "json", schemas.FLAT_ARCHIVE)
    assert back.filter(F.col("flight_date") == one_day).count() == 1
    assert back.count() == flat.count() - counts[one_day] + 1
