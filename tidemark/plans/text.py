"""Text jobs: word counts over free-text lines, batch and running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens
from tidemark.operators.scan import running_count
from tidemark.session import use_utc
from tidemark.sources import tables


def tokens(lines: DataFrame) -> DataFrame:
    """One row per non-empty space-separated token: line_seq, pos (1-based
    among the line's tokens) and word."""
    return lines.select(
        F.col("seq").alias("line_seq"), F.posexplode(space_tokens("line")).alias("_pos", "word")
    ).select("line_seq", (F.col("_pos") + 1).cast("int").alias("pos"), "word")


def count_words(lines: DataFrame) -> DataFrame:
    """Token counts over a ``line`` column, batch or streaming (a stream
    needs update or complete output mode)."""
    words = lines.select(F.explode(space_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """How often each token occurs across all lines (case-sensitive,
    byte-for-byte, only the space separates)."""
    use_utc(spark)
    return count_words(tables.word_lines(spark, base))


WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(string_split(line, ' ')) AS word FROM word_lines)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each token occurrence with the word's running count, lines taken
    in arrival order and tokens in line order."""
    use_utc(spark)
    occ = tokens(tables.word_lines(spark, base))
    return running_count(occ, ["word"], ["line_seq", "pos"]).select("line_seq", "pos", "word", "count")


WORD_COUNT_STREAM_SQL = """
WITH t AS (
  SELECT seq AS line_seq, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word,
         unnest(range(1, len(list_filter(string_split(line, ' '), lambda x: x <> '')) + 1)) AS pos
  FROM word_lines
)
SELECT line_seq, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM t
"""
