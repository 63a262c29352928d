"""Downloaded departure files: which are readable, what they list, and where broken ones go."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.documents import departures_in_files, is_readable
from tarmac.plans.departures import ingest_departure_documents


def test_only_one_whole_object_is_readable(spark):
    # Made-up bodies, some cut off or with text after the object on purpose.
    readable = ['{}', ' \n{"data": [1, {"a": "]}"}]}\t', '{"data": null}', '{"it\'s": "a\\tb \\" {"}', '{"long": "' + 'x\\n' * 50_000 + '"}']
    broken = [None, "", " ", "null", "5", "[]", "[{}]", '{"data": [{"status": "active"}', '{"data": []', '{} x', '{}{}', '{}, {}', '{}] [{}', '{}} {', '{}], [',
              "{'data': []}", '{"data": "a\tb"}', '{"data": \'x\'}', '{"a": "\\"}']
    rows = spark.createDataFrame([(b,) for b in readable + broken], "body string").select("body", is_readable("body").alias("ok")).collect()
    assert {r.body for r in rows if r.ok} == set(readable)


def test_departures_of_both_feeds(spark):
    # Made-up files: an archive day, a live day, an error reply, a broken file and an unknown feed.
    day, at = dt.date(2024, 7, 1), dt.datetime(2024, 7, 1, 5, tzinfo=dt.timezone.utc)
    archive = {"data": [{"status": "active", "departure": {"iataCode": "aaa", "scheduledTime": "2024-07-01T10:00:00.000"}, "more": 1}, {"status": "Active"}]}
    live = {"flights": [{"flightId": "XY1", "departureTime": {"scheduledUtc": "2024-07-01T10:00:00Z", "actualUtc": "2024-07-01T10:02:30Z"}}]}
    files = [("a", "archive", json.dumps(archive)), ("l", "live", json.dumps(live)), ("e", "live", '{"message": "busy"}'),
             ("b", "archive", json.dumps(archive)[:-1]), ("u", "other", json.dumps(archive))]
    documents = spark.createDataFrame([(f, feed, "aaa", day, at, body) for f, feed, body in files], schemas.DEPARTURE_DOCUMENTS)
    sites = spark.createDataFrame([("aaa", "Europe/Stockholm", 0.0, 1.0, 0.0, 1.0)], schemas.SITES)
    rows = {(r.file, r.pos): r for r in departures_in_files(documents, sites).collect()}
    assert set(rows) == {("a", 0), ("a", 1), ("l", 0)}
    assert (rows["a", 0].dep_delay, rows["a", 0].dep_ap_gate, rows["a", 1].status) == (0, "0", "Active")
    assert (rows["l", 0].dep_scheduled, rows["l", 0].dep_delay, rows["l", 0].flight_iata_number) == (dt.datetime(2024, 7, 1, 12), 3, "xy1")


def test_every_file_is_listed_or_set_aside(spark, small, scratch):
    def entries(feed, body):
        try:
            return len(json.loads(body).get({"archive": "data", "live": "flights"}[feed]) or [])
        except ValueError:
            return None

    files = spark.read.parquet(os.path.join(small, "departure_documents.parquet")).select("file", "feed", "body").collect()
    want = {r.file: entries(r.feed, r.body or "") for r in files}
    aside = os.path.join(scratch, "aside")
    found = ingest_departure_documents(spark, small, aside).groupBy("file").agg(F.count("*").alias("n")).collect()
    assert {r.file: r.n for r in found} == {f: n for f, n in want.items() if n}
    kept = {r.file: r.body for r in spark.read.parquet(aside).collect()}
    assert kept == {r.file: r.body for r in files if want[r.file] is None} and kept
