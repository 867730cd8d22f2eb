"""Column expressions for shipment events, all built from Spark's own functions.

Each function takes and returns :class:`pyspark.sql.Column` objects, so it can
be used in ``select``, ``withColumn``, ``filter`` or ``groupBy`` and stays
inside whole-stage code generation.
"""

from freightlake.functions.columns import (
    calendar_parts,
    delivery_progress,
    event_timestamp,
    fuel_risk,
    hour_start,
    is_delayed,
    is_unparseable,
    is_valid_event,
    minutes_between,
    rejection_reason,
    speed_risk,
    surrogate_key,
    temperature_risk,
    utc_date,
    utc_hour,
    valid_fuel,
    valid_speed,
)

__all__ = [
    "calendar_parts",
    "delivery_progress",
    "event_timestamp",
    "fuel_risk",
    "hour_start",
    "is_delayed",
    "is_unparseable",
    "is_valid_event",
    "minutes_between",
    "rejection_reason",
    "speed_risk",
    "surrogate_key",
    "temperature_risk",
    "utc_date",
    "utc_hour",
    "valid_fuel",
    "valid_speed",
]
