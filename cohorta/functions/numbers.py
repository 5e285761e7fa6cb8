"""Expressions for parsing numbers, handling non-finite values, and rounding."""

# Spark's casts also accept "1d", "0x1p3", "NaN" and surrounding tabs, so validate the syntax first.
# Possessive quantifiers prevent backtracking, which keeps matching linear on long values.
_DECIMAL_PATTERN = (
    r"r'^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z'"
)
_INTEGER_PATTERN = r"r'^ *+[+-]?+[0-9]++ *+\z'"
# Fast path for plain decimals, which cannot overflow and so need no finiteness check.
_SIMPLE_DECIMAL_PATTERN = r"r'^[0-9]{1,100}+\.?+[0-9]{0,100}+\z'"
_ZERO_PATTERN = r"r'^[^1-9eE]*+(?:[eE]|\z)'"
_BIGINT_DIGITS = 19


def is_finite(number: str) -> str:
    """Check that the number is neither NaN nor infinite; null input gives null. Spark orders NaN above infinity."""
    return f"abs({number}) < double('Infinity')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {is_finite(number)} THEN {number} END"


def parse_double(text: str) -> str:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces as a double, or return null."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE {_SIMPLE_DECIMAL_PATTERN} THEN {number} WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN {finite_or_null(number)} END"


def parse_integer(text: str, data_type: str) -> str:
    """Parse an integer with optional sign and surrounding spaces as ``data_type``; null if invalid or out of range."""
    return f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS {data_type}) END"


def parse_whole_number(text: str) -> str:
    """Parse a whole number such as 7, 7.0 or 0.7e1 as a bigint; null if invalid, fractional or out of range.

    The value is never converted through a double, which would make adjacent keys above 2^53 collide.
    """
    significant_digits = (
        f"trim(BOTH '0' FROM regexp_replace({text}, r'[eE].*|[^0-9]', ''))"
    )
    decimal_value = f"try_cast({text} AS DECIMAL(38, {_BIGINT_DIGITS}))"
    return f"""CASE
        WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS BIGINT)
        WHEN NOT {text} RLIKE {_DECIMAL_PATTERN} THEN NULL
        WHEN {text} RLIKE {_ZERO_PATTERN} THEN 0L
        WHEN length({significant_digits}) > {_BIGINT_DIGITS} THEN NULL
        WHEN abs(try_cast({text} AS DOUBLE)) NOT BETWEEN 1D AND 1e{_BIGINT_DIGITS}D THEN NULL
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS BIGINT)
    END"""


def round_half_even(number: str, decimals: int = 2) -> str:
    """Round a double by scaling it, rounding half to even, and scaling back.

    This matches NumPy and pandas. Spark's ``bround`` rounds the decimal representation instead, and gives different
    results for values such as 0.545 and 1.015.
    """
    return f"rint(({number}) * 1e{decimals}D) / 1e{decimals}D"
