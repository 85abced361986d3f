"""Column expressions on document texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, and code points 9 to 13.
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space) as a long; 0 for NULL."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    words = F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return F.when(trimmed == "", F.lit(0)).otherwise(words).cast("long")
