"""SQL expressions that parse untrusted strings into typed values. Invalid input yields null instead of an error.

Spark's casts accept more than the feed's format allows (``1d`` is a double, ``2019-10`` a timestamp), so input is
validated against a regex before each cast.
"""

# The formats that the feed allows for dates, times, ids and prices.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_NON_FINITE_PATTERN = r"NaN|Infinity|-Infinity"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def trim_to_null(text: str) -> str:
    """Trim surrounding spaces and convert an empty result to null."""
    return f"nullif(trim({text}), '')"


def to_id(text: str) -> str:
    return f"CASE WHEN {matches(text, _INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT) END"


def to_price(text: str) -> str:
    """Parse a price as a double, which may be NaN or infinite."""
    return f"CASE WHEN {matches(text, f'{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}')} THEN try_cast({text} AS DOUBLE) END"


def is_finite(number: str) -> str:
    return f"abs({number}) < CAST('Infinity' AS DOUBLE)"


def to_decimal(text: str, price: str, precision: int, scale: int) -> str:
    """Parse a price directly as a decimal to avoid floating-point error. Rounds half up; yields null on overflow.

    ``price`` is the same text parsed by `to_price`. It is used to short-circuit extreme values, because the decimal
    parser would expand an exponent such as ``1e-999999999`` digit by digit.
    """
    return (
        f"CASE WHEN abs({price}) < 1e-{scale + 1} THEN CAST(0 AS DECIMAL({precision},{scale})) "
        f"WHEN abs({price}) < 1e{precision - scale} THEN try_cast({text} AS DECIMAL({precision},{scale})) END"
    )


def to_time(text: str) -> str:
    """Parse a timestamp such as ``2019-10-07 18:04:31``, with an optional `` UTC`` suffix."""
    return _parse_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}(?: UTC)?")


def to_time_leniently(text: str) -> str:
    """Like `to_time`, but also accept surrounding spaces and ISO 8601 in UTC. Fractional seconds are truncated."""
    return _parse_timestamp(
        f"trim({text})", rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d+)?(?:Z| UTC)?"
    )


def _parse_timestamp(text: str, pattern: str) -> str:
    return f"CASE WHEN {matches(text, pattern)} THEN try_cast(left({text}, 19) || 'Z' AS TIMESTAMP) END"
