"""SQL expressions for monetary sums and exactly rounded ratios.

Quotients are truncated by integer division before conversion to double, so floating-point error cannot cause an
exact tie to round in the wrong direction.
"""

MONEY = "DECIMAL(38,2)"


def total(expression: str) -> str:
    """Sum the expression, returning 0 instead of null for empty input."""
    return f"coalesce(sum({expression}), 0)"


def money_total(expression: str) -> str:
    return f"CAST({total(expression)} AS {MONEY})"


def ratio(numerator: str, denominator: str, places: int = 4) -> str:
    """Divide two counts or amounts, returning a double rounded half away from zero, or null on division by zero."""
    scale = places + 1
    divisor = (
        f"nullif(CAST({denominator} AS DECIMAL(24,2)), 0) * {10**-scale:.{scale}f}"
    )
    return f"round(({numerator}) DIV ({divisor}), -1) / {10**scale}"


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator, places=2)


def rate_per_second(amount: str, elapsed: str, ticks_per_second: int) -> str:
    """Return the per-second rate as an integer rounded half to even, or null unless elapsed time is positive."""
    scaled = f"CAST({amount} AS DECIMAL(30,0)) * {ticks_per_second}"
    truncated = f"({scaled} DIV ({elapsed}))"
    rounds_away_from_zero = (
        f"2 * abs({scaled} % ({elapsed})) + abs({truncated} % 2) > ({elapsed})"
    )
    return f"CASE WHEN ({elapsed}) > 0 THEN {truncated} + IF({rounds_away_from_zero}, IF(({amount}) < 0, -1, 1), 0) END"
