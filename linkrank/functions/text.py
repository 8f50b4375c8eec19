"""Column expressions for the plain-text formats of a ranking run.

Stored files are read line by line; these helpers express the line grammar with
built-in expressions so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what Java's String.trim removes and what counts as
# blank in every stored text format.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Separators of the stored formats: four spaces between adjacency fields, a tab
# between title and rank, and the count line's prefix.
ADJACENCY_SEPARATOR = "    "
RANK_SEPARATOR = "\t"
REST = "_rest"  # folder beside text files for the rows that fit no line
COUNT_PREFIX = "N=\t"

# A decimal or scientific number such as 1.0, 0.455, .5 or 1.5E-4.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A non-negative decimal integer.
COUNT_PATTERN = r"^N=\t[0-9]+$"


def trim_blank(col: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_AND_SPACE))


def is_blank(col: Column | str) -> Column:
    """True for an empty line or one made only of characters U+0000 to U+0020."""
    return trim_blank(col) == F.lit("")


def is_number(col: Column) -> Column:
    """True when the text is a decimal or scientific number."""
    return col.rlike(NUMBER_PATTERN)


def underscore(col: Column | str) -> Column:
    """Turn each space into an underscore, the title form used in the graph."""
    return F.translate(F.col(col) if isinstance(col, str) else col, " ", "_")


def double_text(col: Column | str) -> Column:
    """Render a double as text that reads back as the same double."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def namespace_prefix(col: Column | str) -> Column:
    """The part of a title before its first ':', or '' when it has none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains(":"), F.substring_index(c, ":", 1)).otherwise(F.lit(""))
