"""Parse single revisions, framed on their own or inside the page records of a full-history dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import trim_blank, underscore
from linkrank.sources.pages import PARSE_OPTIONS, REASON_INCOMPLETE, REASON_MALFORMED, first_of

REVISION_SCHEMA = ("id array<string>, timestamp array<string>, text array<string>, "
                   "contributor array<struct<username:array<string>>>, _corrupt_record string")
HISTORY_SCHEMA = ("title array<string>, revision array<struct<id:array<string>,timestamp:array<string>,"
                  "text:array<string>>>, _corrupt_record string")
# An ISO 8601 time with its zone, as dumps write it.
TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"


def _revision_id(ids: Column) -> Column:
    return trim_blank(first_of(ids)).try_cast("bigint")


def _time(times: Column) -> Column:
    value = trim_blank(first_of(times))
    return F.when(value.rlike(TIME_PATTERN), F.try_to_timestamp(value))


def _reason(broken: Column) -> Column:
    missing = F.col("rev_id").isNull() | F.col("ts").isNull() | F.col("text").isNull()
    return F.when(broken, F.lit(REASON_MALFORMED)).when(missing, F.lit(REASON_INCOMPLETE))


def parse_revisions(records: DataFrame) -> DataFrame:
    """Add rev_id, ts, user_name, text and ``reason`` to ``<revision>`` records.

    ``reason`` is null for a revision with an integer id, a valid time and a text, else
    'malformed' or 'incomplete'.
    """
    parsed = records.select("*", F.inline_outer(F.array(F.from_xml("xml", REVISION_SCHEMA, PARSE_OPTIONS))))
    return (parsed.select(*records.columns, "_corrupt_record",
                          _revision_id(F.col("id")).alias("rev_id"), _time(F.col("timestamp")).alias("ts"),
                          trim_blank(first_of(first_of(F.col("contributor"))["username"])).alias("user_name"),
                          trim_blank(first_of(F.col("text"))).alias("text"))
            .withColumn("reason", _reason(F.col("_corrupt_record").isNotNull())).drop("_corrupt_record"))


def parse_histories(records: DataFrame) -> DataFrame:
    """(dump_name, start, title, rev_id, ts, text, reason): every revision of each page record.

    A record that is not well-formed or has no revision gives one row, with its reason; so does a
    revision without a usable title, id, time or text.
    """
    parsed = records.select("dump_name", "start",
                            F.inline_outer(F.array(F.from_xml("xml", HISTORY_SCHEMA, PARSE_OPTIONS))))
    revisions = parsed.select("dump_name", "start", "_corrupt_record",
                              underscore(trim_blank(first_of(F.col("title")))).alias("title"),
                              F.inline_outer("revision"))
    return (revisions.select("dump_name", "start", "title", _revision_id(F.col("id")).alias("rev_id"),
                             _time(F.col("timestamp")).alias("ts"), trim_blank(first_of(F.col("text"))).alias("text"),
                             "_corrupt_record")
            .withColumn("reason", F.coalesce(_reason(F.col("_corrupt_record").isNotNull()),
                                             F.when(F.col("title").isNull(), F.lit(REASON_INCOMPLETE))))
            .drop("_corrupt_record"))
