"""Multi-precision decimal sums covering the full DOUBLE range, which would overflow any DECIMAL type.

A number is stored as an array of signed nine-digit *limbs*, least significant first, starting at the 18th decimal
place. Limbs at the same index sum exactly, so cents are preserved even when very large amounts cancel out.
"""

_LIMB_DIGITS, _DECIMALS = 9, 18
_MAX_LIMB_INDEX = (308 + _DECIMALS) // _LIMB_DIGITS
# Once a total has this many digits, less significant limbs only increase its exponent.
_SIGNIFICANT_DIGITS = 22


def to_limbs(string_expr: str, double_expr: str) -> str:
    """Split a numeric string into limbs. ``double_expr`` is its value as a finite double, or null for a null result."""
    exponent = (
        f"coalesce(try_cast(regexp_extract({string_expr}, '[eE](.*)') AS INT), 0)"
    )
    digits = f"ltrim('0', regexp_replace({string_expr}, '[eE].*|[^0-9]', ''))"
    width = f"length({digits}) + {exponent} - length(regexp_extract({string_expr}, '[.]([0-9]*)')) + {_DECIMALS}"
    reversed_chunks = f"regexp_extract_all(reverse(rpad({digits}, {width}, '0')), '.{{1,{_LIMB_DIGITS}}}', 0)"
    limbs = f"transform({reversed_chunks}, limb -> bigint(sign({double_expr})) * bigint(reverse(limb)))"
    return f"CASE WHEN abs({double_expr}) >= 1e-{_DECIMALS} THEN {limbs} WHEN {double_expr} IS NOT NULL THEN array(0L) END"


def rounded_quotient(limb_sum_expr: str, divisor: str) -> str:
    """Divide a total by a count, returning a double rounded half away from zero to two decimals (null if count is 0).

    ``limb_sum_expr`` is a SQL expression for the sum of the limbs at zero-based index ``place``, or null if none exist.
    """
    below_precision_limit = f"abs(total.digits) < 1e{_SIGNIFICANT_DIGITS}BD"
    shifted = (
        f"CAST(total.digits AS DECIMAL({_SIGNIFICANT_DIGITS},0)) * {10**_LIMB_DIGITS}"
    )
    extended_digits = f"CAST({shifted} + coalesce({limb_sum_expr}, 0) AS DECIMAL(32,0))"
    quotient_string = f"try_divide(total.digits, {divisor}) || 'e' || total.exponent"
    return f"""aggregate(
        sequence({_MAX_LIMB_INDEX}, 0),
        struct(CAST(0 AS DECIMAL(32,0)) AS digits, -{_DECIMALS} AS exponent),
        (total, place) -> struct(
            IF({below_precision_limit}, {extended_digits}, total.digits) AS digits,
            total.exponent + IF({below_precision_limit}, 0, {_LIMB_DIGITS}) AS exponent),
        total -> coalesce(double(try_cast({quotient_string} AS DECIMAL(38,2))), double({quotient_string})))"""
