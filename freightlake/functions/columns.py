"""Scalar column rules of the shipment-event feed.

All time arithmetic goes through ``unix_micros`` so that dates, hours and
parsed event times are UTC whatever the session time zone is, and every
parse uses the ``try_`` family so that bad input gives NULL under ANSI mode
as well as without it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlake.schema import (
    COLD_C,
    FUEL_MAX,
    FUEL_MIN,
    HIGH_SPEED_KMH,
    HOT_C,
    LOW_FUEL_PCT,
    PAYLOAD_FIELDS,
    SPEED_MIN,
    STATUS_FLOW,
)

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date-time: date, T, time with up to 6 fraction digits, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(text) -> Column:
    """Parse ISO-8601 event time text to a timestamp; NULL when it is not one.

    A missing zone means UTC. Impossible dates and times (30 February, hour 25)
    and any text outside the ISO shape give NULL rather than an error.
    """
    s = _col(text)
    with_zone = F.when(s.rlike(ISO_ZONE_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    shaped = F.when(s.rlike(ISO_DATETIME), with_zone)
    return F.try_to_timestamp(shaped, F.lit(ISO_PATTERN))


def delivery_progress(status) -> Column:
    """Step of a status in the six-step flow (1-6), 0 for anything else.

    Matching is exact: case and surrounding spaces count.
    """
    s = _col(status)
    expr = None
    for step, name in enumerate(STATUS_FLOW, start=1):
        expr = (F.when(s == name, F.lit(step)) if expr is None else expr.when(s == name, F.lit(step)))
    return expr.otherwise(F.lit(0)).cast("int")


def is_delayed(elapsed="elapsed_minutes", estimate="estimated_delivery_minutes") -> Column:
    """True when elapsed minutes exceed the estimate; NULL if either is NULL."""
    return _col(elapsed) > _col(estimate)


def fuel_risk(fuel="fuel_level_pct", low: int = LOW_FUEL_PCT) -> Column:
    """``LOW_FUEL`` below ``low`` percent, else ``NORMAL`` (NULL is NORMAL)."""
    return F.when(_col(fuel) < low, F.lit("LOW_FUEL")).otherwise(F.lit("NORMAL"))


def speed_risk(speed="vehicle_speed_kmh", high: int = HIGH_SPEED_KMH) -> Column:
    """``HIGH_SPEED`` above ``high`` km/h, else ``NORMAL`` (NULL is NORMAL)."""
    return F.when(_col(speed) > high, F.lit("HIGH_SPEED")).otherwise(F.lit("NORMAL"))


def temperature_risk(temp="temperature_c", cold: float = COLD_C, hot: float = HOT_C) -> Column:
    """``COLD_RISK`` below ``cold``, ``HEAT_RISK`` above ``hot`` or NaN, else ``NORMAL``."""
    t = _col(temp)
    return (
        F.when(t < cold, F.lit("COLD_RISK"))
        .when(F.isnan(t) | (t > hot), F.lit("HEAT_RISK"))
        .otherwise(F.lit("NORMAL"))
    )


def valid_fuel(fuel="fuel_level_pct") -> Column:
    """Fuel level within 0-100 percent inclusive; NULL fuel fails (never NULL)."""
    return F.coalesce(_col(fuel).between(FUEL_MIN, FUEL_MAX), F.lit(False))


def valid_speed(speed="vehicle_speed_kmh") -> Column:
    """Speed of at least 0 km/h, with no upper bound; NULL speed fails (never NULL)."""
    return F.coalesce(_col(speed) >= SPEED_MIN, F.lit(False))


def is_valid_event(prefix: str = "") -> Column:
    """The admission rule of the clean table.

    event_id, shipment_id and status must be present, fuel must lie in
    0-100 and speed must be at least 0; a NULL fuel or speed fails. Nothing
    else is checked. Never NULL.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return (
        c("event_id").isNotNull()
        & c("shipment_id").isNotNull()
        & c("status").isNotNull()
        & valid_fuel(c("fuel_level_pct"))
        & valid_speed(c("vehicle_speed_kmh"))
    )


def is_unparseable(prefix: str = "") -> Column:
    """True when all 14 payload fields are NULL (the payload did not parse)."""
    all_null = F.lit(True)
    for f in PAYLOAD_FIELDS:
        all_null = all_null & F.col(prefix + f).isNull()
    return all_null


def rejection_reason() -> Column:
    """First admission rule a raw row breaks, or NULL when it passes them all."""
    fuel = F.col("fuel_level_pct")
    speed = F.col("vehicle_speed_kmh")
    return (
        F.when(is_unparseable(), F.lit("unparseable"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("shipment_id").isNull(), F.lit("missing_shipment_id"))
        .when(F.col("status").isNull(), F.lit("missing_status"))
        .when(~valid_fuel(fuel), F.lit("fuel_out_of_range"))
        .when(~valid_speed(speed), F.lit("speed_invalid"))
    )


def _micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    m = _micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return (F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def minutes_between(start, end) -> Column:
    """(end - start) in minutes as a double; negative when end is earlier."""
    return (_micros(end) - _micros(start)) / F.lit(float(MICROS_PER_MINUTE))


def calendar_parts(ts) -> list[Column]:
    """``event_date``, ``year``, ``month``, ``day`` and ``hour`` of a timestamp, in UTC."""
    d = utc_date(ts)
    return [
        d.alias("event_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        utc_hour(ts).alias("hour"),
    ]


def surrogate_key(*cols) -> Column:
    """A 64-bit key derived from the natural key.

    The key is a pure function of the value, so every evaluation (the
    dimension, the fact, a later rebuild) gives the same key for the same
    member and no join is needed to agree on it. Callers check uniqueness
    before writing a dimension.
    """
    return F.xxhash64(*[_col(c) for c in cols])
