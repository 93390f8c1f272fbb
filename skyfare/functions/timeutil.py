"""Wall-clock helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def wall_clock_as_utc(spark: SparkSession, wall_clock: Column) -> Column:
    """The instant at which a zone-less wall-clock time reads the same in UTC.

    Event-time windows and watermarks need instants; flight times are stored
    without a zone, so they are placed on the UTC clock, whatever zone the
    session uses.
    """
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    ntz = wall_clock.cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(session_tz), ntz).cast("timestamp")


def utc_wall_clock(spark: SparkSession, instant: Column) -> Column:
    """The zone-less UTC wall-clock reading of an instant."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), instant.cast("timestamp_ntz"))
