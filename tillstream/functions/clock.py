"""UTC date and time expressions, computed from epoch seconds to be independent of the session time zone."""

HOUR = 3_600
DAY = 86_400


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def time_bucket_start(timestamp: str, bucket_seconds: int) -> str:
    """Truncate the timestamp to the start of its time bucket."""
    return f"timestamp_seconds({time_bucket(timestamp, bucket_seconds)} * {bucket_seconds})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({time_bucket(timestamp, DAY)} AS INT))"


def utc_hour(timestamp: str) -> str:
    return f"CAST(pmod({time_bucket(timestamp, HOUR)}, 24) AS INT)"


def utc_month(timestamp: str) -> str:
    """Format the timestamp's UTC month as ``yyyy-MM``."""
    return f"left(CAST({utc_date(timestamp)} AS STRING), 7)"
