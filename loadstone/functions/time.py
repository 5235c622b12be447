"""Instants, zoned wall times and fixed-length run intervals.

All interval arithmetic is done on instants (microseconds since the epoch), so
results do not depend on the session time zone, and a day with a clock change
simply has more or fewer intervals in local time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def instant(text: str) -> dt.datetime:
    """Parse an ISO-8601 instant such as ``2025-11-03T14:00:00Z``."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError(f"instant {text!r} has no offset")
    return value.astimezone(UTC)


def local_instant(wall: str, zone: str) -> dt.datetime:
    """The instant of a wall-clock time in a named zone, e.g. ``2025-10-26T00:00``."""
    return dt.datetime.fromisoformat(wall).replace(tzinfo=ZoneInfo(zone)).astimezone(UTC)


def micros(value: dt.datetime) -> int:
    delta = value.astimezone(UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: dt.datetime | None) -> Column:
    """A timestamp literal for an instant (null for None)."""
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros(value)))


_DAY_US = 86_400_000_000


def _wall_micros(ts: Column, zone: str) -> Column:
    """Microseconds of the wall-clock reading of an instant in ``zone``, counted as if it were UTC."""
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def iso_local(ts: Column, zone: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss±HH:MM`` in ``zone``; the offset tells repeated hours apart.

    Built from integer arithmetic on microseconds, so it does not depend on the
    session time zone and stays in generated code.
    """
    wall = _wall_micros(ts, zone)
    offset_min = ((wall - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")
    second_of_day = (F.pmod(wall, F.lit(_DAY_US)) / F.lit(1_000_000)).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    def div(c: Column, n: int) -> Column:
        return (c / F.lit(n)).cast("int")

    clock = F.concat_ws(":", two(div(second_of_day, 3600)), two(div(second_of_day, 60) % 60), two(second_of_day % 60))
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.concat(sign, two(div(F.abs(offset_min), 60)), F.lit(":"), two(F.abs(offset_min) % 60))
    text = F.concat(local_date(ts, zone).cast("string"), F.lit("T"), clock, offset)
    return F.when(ts.isNotNull(), text)


def local_date(ts: Column, zone: str) -> Column:
    """The calendar date of an instant in ``zone``."""
    return F.date_from_unix_date(F.floor(_wall_micros(ts, zone) / F.lit(_DAY_US)).cast("int"))


@dataclass(frozen=True)
class IntervalGrid:
    """Back-to-back run intervals ``[s_i, e_i]`` of fixed length over a span of instants.

    ``s_0 = start``, ``e_i = s_i + every = s_(i+1)`` and the last interval ends
    at ``end``. Rows are assigned right-closed: ``s_i < t <= e_i``, except
    that the first interval also takes ``t = s_0``. That is the interval whose
    on-time run moves the row when runs go in order, since the earlier of two
    runs that share an edge takes the edge row.
    """

    start: dt.datetime
    end: dt.datetime
    every: dt.timedelta = dt.timedelta(minutes=15)

    @classmethod
    def local(cls, start_wall: str, end_wall: str, zone: str, minutes: int = 15) -> "IntervalGrid":
        return cls(local_instant(start_wall, zone), local_instant(end_wall, zone), dt.timedelta(minutes=minutes))

    @property
    def step_us(self) -> int:
        return int(self.every / dt.timedelta(microseconds=1))

    @property
    def start_us(self) -> int:
        return micros(self.start)

    @property
    def end_us(self) -> int:
        return micros(self.end)

    @property
    def count(self) -> int:
        span = self.end_us - self.start_us
        if span % self.step_us:
            raise ValueError("the span is not a whole number of intervals")
        return span // self.step_us

    def index(self, ts: Column) -> Column:
        """Right-closed interval number of an instant; null outside ``[start, end]`` or for null."""
        us = F.unix_micros(ts)
        offset = us - F.lit(self.start_us)
        idx = F.when(offset == 0, F.lit(0)).otherwise(F.floor((offset - F.lit(1)) / F.lit(self.step_us)))
        inside = us.isNotNull() & (us >= F.lit(self.start_us)) & (us <= F.lit(self.end_us))
        return F.when(inside, idx.cast("long"))

    def on_end_edge(self, ts: Column) -> Column:
        """True when an instant lies exactly on the end of its interval (and is not ``s_0``)."""
        offset = F.unix_micros(ts) - F.lit(self.start_us)
        return (offset > 0) & (F.pmod(offset, F.lit(self.step_us)) == 0)

    def start_of(self, idx: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + idx * F.lit(self.step_us))

    def end_of(self, idx: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + (idx + F.lit(1)) * F.lit(self.step_us))

    def end_us_of(self, idx: Column) -> Column:
        return F.lit(self.start_us) + (idx + F.lit(1)) * F.lit(self.step_us)
