"""Parse framed ``<page>`` records into pages, and set aside the records that are not.

Parsing is Spark's own ``from_xml`` in permissive mode with a minimal schema: the
title, the optional redirect target, and the text of each revision. Column pruning
is by construction - nothing else in the record is materialised. A record that is
not well-formed lands in ``_corrupt_record``; one that is well-formed but lacks the
title, a revision or the first revision's text is 'incomplete'. An empty text
element is a valid, empty page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import trim_blank, underscore

# Titles and texts are arrays, so that the first of several counts.
PARSE_SCHEMA = ("title array<string>, redirect struct<_title:string>, "
                "revision array<struct<text:array<string>>>, _corrupt_record string")
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

REASON_MALFORMED = "malformed"
REASON_INCOMPLETE = "incomplete"


def first_of(values: Column) -> Column:
    """The first of an element's repeats, null when there is none."""
    return F.try_element_at(values, F.lit(1))


def parse_records(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Add parsed fields to every record, keeping its other columns.

    Adds ``title`` and ``text`` (trimmed, entities decoded, null when missing),
    ``redirect_to`` (raw attribute value), ``revisions`` (number of revision
    children) and ``reason`` (null for a page, else 'malformed' or 'incomplete').
    """
    # The parse is the output of a generator: Catalyst cannot push the reject
    # filters below it, so each record is parsed exactly once instead of once per
    # filter conjunct that mentions a parsed field.
    parsed = F.inline_outer(F.array(F.from_xml(F.col(xml_col), PARSE_SCHEMA, PARSE_OPTIONS)))
    title = first_of(F.col("_title"))
    text = first_of(first_of(F.col("_revision"))["text"])
    reason = (F.when(F.col("_corrupt_record").isNotNull(), F.lit(REASON_MALFORMED))
              .when(title.isNull() | text.isNull(), F.lit(REASON_INCOMPLETE)))
    return (records
            .select("*", parsed)
            .withColumnsRenamed({"title": "_title", "redirect": "_redirect", "revision": "_revision"})
            .select(*records.columns,
                    trim_blank(title).alias("title"),
                    trim_blank(text).alias("text"),
                    F.col("_redirect._title").alias("redirect_to"),
                    F.coalesce(F.size("_revision"), F.lit(0)).alias("revisions"),
                    reason.alias("reason")))


def pages(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """(title, text) of every record that is a page; repeated records stay repeated."""
    return (parse_records(records, xml_col)
            .where(F.col("reason").isNull())
            .select("title", "text"))


def page_titles(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Distinct page titles in graph form (spaces as underscores)."""
    return (parse_records(records, xml_col)
            .where(F.col("reason").isNull())
            .select(underscore("title").alias("title"))
            .distinct())


def rejects(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Records that are not pages, with their reason and every original column."""
    parsed = parse_records(records, xml_col)
    keep = [c for c in records.columns] + ["reason"]
    return parsed.where(F.col("reason").isNotNull()).select(*keep)


def reject_counts(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """(reason, n): rejected records per reason, repeats counted each time."""
    return (parse_records(records, xml_col)
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))


def redirects(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Distinct (title, redirect_to) of pages with a redirect target, both in graph form."""
    parsed = parse_records(records, xml_col).where(F.col("reason").isNull())
    return (parsed
            .where(F.col("redirect_to").isNotNull())
            .select(underscore("title").alias("title"),
                    underscore(trim_blank("redirect_to")).alias("redirect_to"))
            .distinct())
