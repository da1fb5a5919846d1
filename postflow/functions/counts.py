"""Parse follower counts from abbreviated strings such as ``532``, ``10k`` or ``1.5M``.

There are two parsing modes. *Textual* mode replaces the suffix with zeros and truncates to a 32-bit
integer; stored tables have always used it, although it parses ``1.5k`` as 1 and ``3B`` as null.
*Scaled* mode treats the suffix as a multiplier and returns the actual value; all metrics use it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.schema import COUNT_SUFFIX_ZEROS

_PADDING = r"[\x00-\x20\x7f]*"
_DECIMAL = (
    rf"^{_PADDING}(?<sign>[+-]?)(?=\.?[0-9])(?<whole>[0-9]*)(?:\.[0-9]*)?{_PADDING}\z"
)

_SUFFIXES = "".join(suffix.lower() + suffix.upper() for suffix in COUNT_SUFFIX_ZEROS)
_ABBREVIATED = rf"^ *[0-9]{{1,19}}(?:\.[0-9]{{1,6}})?[{_SUFFIXES}]? *\z"


def expand_count_suffix(text: Column) -> Column:
    """Replace every ``k``, ``M`` and ``B`` (case-sensitive) with the corresponding zeros."""
    for suffix, n_zeros in COUNT_SUFFIX_ZEROS.items():
        text = F.replace(text, F.lit(suffix), F.lit("0" * n_zeros))
    return text


def lenient_int(value: Column) -> Column:
    """Truncate to a 32-bit integer. Invalid input or overflow returns null, even in ANSI mode."""
    text = value.cast("string")
    integer_part = F.regexp_replace(text, _DECIMAL, "${sign}0${whole}")
    return F.when(text.rlike(_DECIMAL), integer_part.try_cast("int"))


def parse_textual_count(text: Column) -> Column:
    """Parse a count in textual mode: ``10k`` is 10000, but ``1.5k`` is 1 and ``3B`` is null."""
    return lenient_int(expand_count_suffix(text))


def parse_scaled_count(text: Column) -> Column:
    """Parse a count in scaled mode, floored to a bigint: ``1.5k`` is 1500. Null if invalid."""
    number = F.btrim(text, F.lit(" " + _SUFFIXES)).cast("decimal(25,6)")
    last_char = F.right(F.rtrim(text), F.lit(1))
    multiplier = F.coalesce(
        *(
            F.when(last_char.isin(suffix.lower(), suffix.upper()), 10**n_zeros)
            for suffix, n_zeros in COUNT_SUFFIX_ZEROS.items()
        ),
        F.lit(1),
    )
    return F.when(
        text.rlike(_ABBREVIATED), F.floor(number * multiplier).try_cast("bigint")
    )


def parse_count(text: Column, mode: str) -> Column:
    """Parse a count using the given ``mode``: ``"textual"`` or ``"scaled"``."""
    parsers = {"textual": parse_textual_count, "scaled": parse_scaled_count}
    if mode not in parsers:
        raise ValueError(f"counts must be one of {sorted(parsers)}, not {mode!r}")
    return parsers[mode](text)


def parse_follower_count() -> Column:
    """Parse a raw pin's ``follower_count`` in scaled mode."""
    return parse_scaled_count(F.col("follower_count"))


def power_of_ten_bucket(count: Column) -> Column:
    """Round a count down to a power of ten. A count of 0 returns 0."""
    n_digits = F.length(count.cast("string"))
    return F.when(count == 0, 0).otherwise(
        F.rpad(F.lit("1"), n_digits, "0").cast("bigint")
    )
