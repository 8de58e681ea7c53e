"""Column functions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_length(text: Column) -> Column:
    """Unicode code points; a null text counts as 0."""
    return F.coalesce(F.char_length(text), F.lit(0))


def word_count(text: Column) -> Column:
    """Pieces between single U+0020 spaces; two adjacent spaces make an empty
    piece that counts. Empty and null text give 0."""
    pieces = F.size(F.split(text, " ", -1))
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(pieces)
