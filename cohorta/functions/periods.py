"""Truncate ``TIMESTAMP_NTZ`` values to calendar periods. Avoids ``date_trunc``, which uses the session time zone."""


def day(timestamp: str) -> str:
    """Return the date of the timestamp."""
    return f"CAST({timestamp} AS DATE)"


def hour_start(timestamp: str) -> str:
    """Truncate the timestamp to the start of the hour."""
    return f"CAST({day(timestamp)} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before the date of the timestamp."""
    return f"trunc({day(timestamp)}, 'week')"
