"""Readers of the raw chain exports.

Raw exports are parquet, normally laid out in ``date=YYYY-MM-DD`` folders.  Readers take a fixed schema, so
columns bind by name, a file lacking a column yields NULLs, and the ``date`` folder value stays a string.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas

_DAY = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$")


def parse_day(text: str) -> dt.date:
    """A 'YYYY-M-D' date parameter (one- or two-digit month and day) as a calendar date."""
    match = _DAY.match(text.strip()) if isinstance(text, str) else None
    if not match:
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
    year, month, day = (int(g) for g in match.groups())
    return dt.date(year, month, day)


def date_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Both ends of an inclusive date range, validated; a reversed range is an error."""
    if start is None or end is None:
        raise ValueError("both start and end dates are required")
    first, last = parse_day(start), parse_day(end)
    if first > last:
        raise ValueError(f"reversed date range: {start} is after {end}")
    return first, last


def in_date_range(first: dt.date, last: dt.date, column: str = "date"):
    """Predicate on a 'YYYY-MM-DD' text column compared as calendar dates.  On a date-partitioned layout this is
    a partition filter, so folders outside the range are never listed for reading.

    Elsewhere a plain range of texts goes to the files along with it, so that parts of them are skipped.  It holds every way
    to write a day of the range, with or without leading zeros.
    """
    day = F.to_date(F.col(column), "yyyy-M-d")
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    texts = [f"{d.year:04}-{month}-{number}" for d in days for month in (d.month, f"{d.month:02}") for number in (d.day, f"{d.day:02}")]
    return F.col(column).between(F.lit(min(texts)), F.lit(max(texts))) & day.between(F.lit(first), F.lit(last))


def read_eth(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Ethereum exports of either generation, as the current 22 columns plus receipt_root, bound by name."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schemas.ETH_MERGED_SCHEMA).parquet(*paths).select(*schemas.ETH_MERGED_SCHEMA.fieldNames())


def read_btc(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Bitcoin exports with their nested inputs and outputs."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schemas.BTC_RAW_SCHEMA).parquet(*paths).select(*schemas.BTC_RAW_SCHEMA.fieldNames())


def scan_merged_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read export files whose columns differ as one table with the union of their columns.

    Uses parquet schema merging (the file footers decide the columns), then puts the known columns in the
    export's order; a column a file lacks is NULL on its rows.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    known = [c for c in schemas.ETH_MERGED_SCHEMA.fieldNames() if c in merged.columns]
    extra = [c for c in merged.columns if c not in known]
    return merged.select(*known, *extra)


def scan_date_range(spark: SparkSession, paths: Sequence[str] | str, start: str, end: str) -> DataFrame:
    """Raw Ethereum rows (22 current columns) whose date lies in [start, end], compared as dates.

    The range is validated before anything is read.  An empty range gives an empty frame with the full schema.
    """
    first, last = date_range(start, end)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.schema(schemas.ETH_RAW_SCHEMA).parquet(*paths)
    return raw.where(in_date_range(first, last)).select(*schemas.ETH_RAW_SCHEMA.fieldNames())
