"""Web-server access logs.

A well-formed line is ``ip user - dd/MM/yyyy:HH:mm:ss +zone METHOD URL``:
fields split on single spaces (two spaces give an empty field).  Lines are
valid with at least seven fields and a real time in field 4, read as UTC
with the zone field ignored.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import strip_one_cr

TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _fields(line: Column) -> Column:
    return F.split(strip_one_cr(line), " ", -1)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One row per line: seq, valid, ip, user_id, ts, method, url (the last
    five null for invalid lines).  Time is parsed with the session zone,
    which jobs pin to UTC."""
    f = _fields(F.col("line"))
    stamp = F.get(f, 3)
    ts = F.try_to_timestamp(stamp, F.lit(TIME_FORMAT))
    valid = F.coalesce(
        (F.size(f) >= 7) & stamp.rlike(TIME_PATTERN) & ts.isNotNull(), F.lit(False)
    )
    return lines.select(
        "seq",
        valid.alias("valid"),
        F.when(valid, F.get(f, 0)).alias("ip"),
        F.when(valid, F.get(f, 1)).alias("user_id"),
        F.when(valid, ts).alias("ts"),
        F.when(valid, F.get(f, 5)).alias("method"),
        F.when(valid, F.get(f, 6)).alias("url"),
    )


def write_access_log(lines: DataFrame, output: str, mode: str = "overwrite") -> None:
    """Write valid requests to ``output/requests`` and the raw lines that
    do not parse to ``output/quarantine``, from one parse of the input."""
    parsed = parse_access_log(lines).persist()
    try:
        parsed.where("valid").drop("valid").write.mode(mode).parquet(f"{output}/requests")
        bad = lines.join(parsed.where(~F.col("valid")).select("seq"), "seq", "left_semi")
        bad.write.mode(mode).parquet(f"{output}/quarantine")
    finally:
        parsed.unpersist()
