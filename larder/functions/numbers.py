"""SQL expressions for parsing numbers from dirty text and for arithmetic that is safe under ANSI mode."""

import math
from collections.abc import Iterable

from larder.functions.sql import literal, quoted

INFINITY = literal(math.inf)
ID_LIMIT = 2**53

# A plain cast also accepts '1.0d', '0x1p3' and 'NaN'. Rejecting text that matches this restricts it to decimals.
_NON_DECIMAL_PATTERN = literal("[^0-9eE+. -]")


def _parse_decimal(text: str) -> str:
    """Parse ASCII decimal text as a double, allowing a sign, fraction, exponent and surrounding spaces."""
    return f"try_cast(IF({text} RLIKE {_NON_DECIMAL_PATTERN}, NULL, {text}) AS DOUBLE)"


def finite_number(text: str) -> str:
    """Parse text as a finite number, returning null for anything else."""
    return f"nullif(nullif({_parse_decimal(text)}, {INFINITY}), -{INFINITY})"


def number_or_infinity(text: str) -> str:
    """Parse text as a number, accepting 'inf' and 'infinity'. Invalid input yields null, never NaN."""
    infinity_pattern = literal(r"(?i)\A *[+-]?inf(?:inity)? *\z")
    signed_infinity = f"IF(contains({text}, '-'), -{INFINITY}, {INFINITY})"
    return f"coalesce({_parse_decimal(text)}, IF({text} RLIKE {infinity_pattern}, {signed_infinity}, NULL))"


def whole_number(text: str) -> str:
    """Parse an id ('12', '12.0', '1.2e1'), returning null unless it is an integer in a double's exact range."""
    value = f"try_cast({text} AS DOUBLE)"
    short_int_pattern = literal(r"\A[0-9]{1,15}\z")
    return f"""CASE WHEN {text} RLIKE {short_int_pattern} THEN try_cast({text} AS BIGINT)
                    WHEN {text} RLIKE {_NON_DECIMAL_PATTERN} THEN NULL
                    WHEN {value} % 1 = 0 AND abs({value}) < {ID_LIMIT} THEN try_cast({value} AS BIGINT) END"""


def all_finite(columns: Iterable[str]) -> str:
    """Check that no column is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return " AND ".join(
        f"{name} > -{INFINITY} AND {name} < {INFINITY}" for name in map(quoted, columns)
    )


def round_half_even(value: str, decimals: int) -> str:
    """Round the scaled binary value half to even, unlike SQL's ``round``, which uses the decimal representation."""
    return f"rint(({value}) * {10**decimals}) / {10**decimals}"


def stable_mean(value: str) -> str:
    """Build a mean aggregate clamped to the range of the values, so it is exact for a constant column."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def stable_stddev(value: str, stddev_func: str) -> str:
    """Build a ``stddev_pop`` or ``stddev_samp`` aggregate that is exactly 0 for a constant column."""
    return f"{stddev_func}({value}) * IF(min({value}) = max({value}), 0, 1)"
