"""Text tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on the single space character.

    Empty tokens (leading, trailing or doubled spaces) are dropped.  Only the
    space separates: tabs and carriage returns stay inside their token, and
    no case folding or trimming is applied.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(col, " ", -1), lambda tok: tok != F.lit(""))
