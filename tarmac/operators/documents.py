"""Raw departure files as downloaded: tell readable ones from broken ones and list their departures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.flights import FLAT_ARCHIVE_COLUMNS, flatten_archive, flatten_live

# The list that holds a feed's departures, and the schema of its documents.
DOCUMENT_LISTS = {"archive": ("data", schemas.ARCHIVE_DOCUMENT), "live": ("flights", schemas.LIVE_DOCUMENT)}

# Strings as JSON allows them: control characters and quotes are escaped.
STRINGS = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'

DEPARTURE_COLUMNS = FLAT_ARCHIVE_COLUMNS[FLAT_ARCHIVE_COLUMNS.index("status"):]


def is_readable(body: str) -> Column:
    """Whether a text is one complete JSON object, white space around it aside; never NULL.

    Spark's JSON functions stop at the end of the first value. Inside a list
    and inside an object, whatever follows that value has to be valid too, and
    no text can close both. They also take single quotes and control characters
    in strings, so nothing of either may be left once all proper strings are out.
    """
    text = F.col(body)
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}"))))
    proper = ~F.regexp_replace(text, STRINGS, "").rlike("[\"']")
    return F.coalesce(text.rlike(r"\A[ \t\r\n]*\{") & proper & (in_list == 1) & (in_object == 1), F.lit(False))


def unreadable_files(documents: DataFrame) -> DataFrame:
    """Files whose body is missing or broken, whole, for a later look or a new download."""
    return documents.filter(~is_readable("body"))


def _entries(documents: DataFrame, feed: str) -> DataFrame:
    """One raw row per listed departure of a feed's readable files, with its position in the list."""
    field, schema = DOCUMENT_LISTS[feed]
    listed = documents.filter((F.col("feed") == feed) & is_readable("body")).withColumn("listed", F.from_json("body", schema)[field])
    return listed.select("file", "site", "flight_date", "landed_at", F.posexplode("listed").alias("doc_pos", "entry")).select(
        "file", "site", "flight_date", "landed_at", "doc_pos", "entry.*")


def departures_in_files(documents: DataFrame, sites: DataFrame) -> DataFrame:
    """Flat departure rows of all readable files of both feeds; repeated entries and files all stay.

    A file without its list, as an error reply, has no rows.
    """
    archive = flatten_archive(_entries(documents, "archive"), carry=["file", "landed_at"])
    live = flatten_live(_entries(documents, "live").withColumn("fetched_at", F.col("landed_at")), sites, carry=["file", "landed_at"])
    both = [flat.select("file", F.col("doc_pos").alias("pos"), F.lit(feed).alias("feed"), "site", "flight_date", "landed_at", *DEPARTURE_COLUMNS)
            for feed, flat in (("archive", archive), ("live", live))]
    return both[0].unionByName(both[1])
