"""Client wall clock + client zone -> instant and business day in the reporting zone."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .columns import col

# Fixed-offset zone ids the JVM accepts, such as GMT+08:00, UTC-5 or +05:30; 18 hours at most.
FIXED_OFFSET = r"^(GMT|UTC|UT)?[+-]((0?[0-9]|1[0-7])(:[0-5][0-9]){0,2}|18(:00){0,2})$"
# Names of the time-zone database that the JVM leaves out.
LEFT_OUT = {"EST": "-05:00", "MST": "-07:00", "HST": "-10:00", "ROC": "Asia/Taipei"}


@lru_cache(maxsize=1)
def _region_ids() -> tuple[str, ...]:
    """Region zone ids known to the JVM's time-zone database (about 600 names)."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("time zones are read from an active Spark session")
    ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return tuple(sorted(str(z) for z in ids))


def known_zone(zone: Column) -> Column:
    """True for a zone the converter accepts; screening first keeps a bad name from failing the job."""
    return zone.isin(*_region_ids()) | zone.rlike(FIXED_OFFSET)


def client_zone(zone) -> Column:
    """The client's zone; NULL or empty means UTC, an unknown name gives NULL."""
    z = col(zone)
    out = F.when(z.isNull() | (z == ""), F.lit("UTC"))
    for name, same in LEFT_OUT.items():
        out = out.when(z == name, F.lit(same))
    return out.when(known_zone(z), z)


def utc_wallclock(wallclock, zone) -> Column:
    """A zone-less client wall clock re-expressed as a zone-less UTC wall clock (earlier instant when ambiguous)."""
    z = client_zone(zone)
    return F.when(z.isNotNull(), F.convert_timezone(z, F.lit("UTC"), col(wallclock)))


def utc_instant(utc) -> Column:
    """The instant (timestamp) of a zone-less UTC wall clock."""
    utc = col(utc)
    if SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "GMT"):
        return utc.cast("timestamp")
    return F.concat(utc.cast("string"), F.lit("Z")).cast("timestamp")  # else the session's zone would shift it


def event_instant(wallclock, zone) -> Column:
    """The instant (timestamp) of a client wall clock read in the client's zone."""
    return utc_instant(utc_wallclock(wallclock, zone))


def utc_wallclock_date(ts_ntz, report_zone: str) -> Column:
    """Date in the reporting zone of a zone-less UTC wall clock."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(report_zone), col(ts_ntz)))


def business_date(wallclock, zone, report_zone: str) -> Column:
    """Business day: the reporting-zone date of a client wall clock read in the client's zone."""
    return utc_wallclock_date(utc_wallclock(wallclock, zone), report_zone)
