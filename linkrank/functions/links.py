"""Wikilink extraction and normalisation as built-in column expressions.

A link is the shortest ``[[...]]`` run on one line; Java's regex dot already
stops at LF, CR, U+0085, U+2028 and U+2029, which is exactly the line-terminator
rule. The target is the last non-empty piece after splitting on ``[[`` (a link
inside an image caption), cut before the first pipe (the label), with spaces
turned into underscores. Nothing is trimmed and case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.text import underscore

# Shortest [[...]] on a single line; group 1 is the inside of the brackets.
WIKILINK_PATTERN = r"\[\[(.*?)\]\]"
# Where a raw link is split to find a nested link.
NESTED_OPEN_PATTERN = r"\[\["

# Filter reasons, in the order they are tested.
REASON_EMPTY = "empty"
REASON_COLON = "colon"
REASON_SECTION = "section"
REASON_TAB = "tab"
REASON_SELF = "self"
REASON_KEPT = "kept"


def raw_links(text: Column) -> Column:
    """Array of the raw insides of every wikilink in ``text``, left to right."""
    return F.regexp_extract_all(text, F.lit(WIKILINK_PATTERN), 1)


def link_target(raw: Column) -> Column:
    """The normalised target title a raw wikilink names ('' when it names none)."""
    pieces = F.filter(F.split(raw, NESTED_OPEN_PATTERN), lambda piece: piece != F.lit(""))
    last = F.coalesce(F.try_element_at(pieces, F.lit(-1)), F.lit(""))
    return underscore(F.substring_index(last, "|", 1))


def filter_reason(src: Column, dst: Column) -> Column:
    """First reason a link occurrence is dropped, or 'kept'.

    Only the target is tested for ':' and '#', so a source such as 'Talk:A'
    stays; the test runs after the label cut, so '[[A|b:c]]' is kept as 'A'.
    """
    return (F.when(dst == F.lit(""), F.lit(REASON_EMPTY))
            .when(dst.contains(":"), F.lit(REASON_COLON))
            .when(dst.contains("#"), F.lit(REASON_SECTION))
            .when(dst.contains("\t"), F.lit(REASON_TAB))
            .when(dst == src, F.lit(REASON_SELF))
            .otherwise(F.lit(REASON_KEPT)))


def is_edge(src: Column, dst: Column) -> Column:
    """True for a link occurrence that becomes a graph edge."""
    return ((dst != F.lit("")) & ~dst.contains(":") & ~dst.contains("#")
            & ~dst.contains("\t") & (dst != src))
