"""Time-zone names and local-calendar conversions.

A zone is valid when it is a name of the IANA time-zone database matched
exactly: case-sensitive and untrimmed.  The list comes from the tz database
shipped with Python (``zoneinfo``); it has about 600 names, so the check is
an in-memory hash-set lookup inside the generated code, with no join.

Invalid names never reach Spark's zone functions, which throw on them: every
conversion is guarded by ``when(valid, zone)`` so an invalid zone yields NULL.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entries of the tz database that are not usable zones: the placeholder for
# unconfigured systems and the local-time link.
EXCLUDED_NAMES = frozenset({"Factory", "localtime"})
# A link that the JVM's zone rules do not carry, and the zone it stands for.
LINKS = {"ROC": "Asia/Taipei"}

DEFAULT_ZONE = "America/Toronto"


@functools.lru_cache(maxsize=1)
def zone_names() -> tuple[str, ...]:
    """All valid zone names, sorted."""
    return tuple(sorted(set(zoneinfo.available_timezones()) - EXCLUDED_NAMES))


def is_valid_zone(zone: Column) -> Column:
    """True when ``zone`` is an exact IANA zone name; false for NULL too."""
    return F.coalesce(zone.isin(list(zone_names())), F.lit(False))


def known_name(zone: Column) -> Column:
    """A valid zone under a name that the JVM knows."""
    for name, target in LINKS.items():
        zone = F.when(zone == name, F.lit(target)).otherwise(zone)
    return zone


def safe_zone(zone: Column) -> Column:
    """``zone`` when valid, else NULL, so zone functions never see bad names."""
    return F.when(is_valid_zone(zone), known_name(zone))


def local_time(instant: Column, zone: Column) -> Column:
    """Wall-clock time of ``instant`` in ``zone`` as ``timestamp_ntz``."""
    return F.from_utc_timestamp(instant, safe_zone(zone)).cast("timestamp_ntz")


def local_date(instant: Column, zone: Column) -> Column:
    """Calendar date of ``instant`` in ``zone``."""
    return F.to_date(F.from_utc_timestamp(instant, safe_zone(zone)))


def local_date_of_valid(instant: Column, zone: Column) -> Column:
    """Calendar date of ``instant`` in a zone already known to be valid.

    For rows filtered on ``is_valid_zone`` earlier in the plan; skipping the
    repeated name check keeps plans small.
    """
    return F.to_date(F.from_utc_timestamp(instant, known_name(zone)))


def local_time_of_valid(instant: Column, zone: Column) -> Column:
    """Wall-clock time of ``instant`` in a zone already known to be valid."""
    return F.from_utc_timestamp(instant, known_name(zone)).cast("timestamp_ntz")


def instant_of_local(wall_time: Column, zone: Column) -> Column:
    """The instant at which ``zone`` shows ``wall_time``.

    A wall time skipped by a daylight-saving gap moves forward by the gap;
    a repeated one takes the earlier instant.
    """
    return F.to_utc_timestamp(wall_time.cast("timestamp"), safe_zone(zone))
