"""Words as column expressions: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\f\r"


def words_of(text: str) -> Column:
    """The words of a text; none if it is null."""
    bare = F.btrim(F.col(text), F.lit(_SPACES))
    return F.when(bare != "", F.split(bare, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: str) -> Column:
    return F.size(words_of(text)).cast("long")
