"""Column expressions shared by the operators; all are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETHER = 1e18
# A whole number with an optional minus sign, as the labelled export writes integers.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal number with an optional exponent, such as 88699355000000000 or 1.2345e+21.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A quantity as live feeds send it: digits of either case after 0x, of any length.
HEX_TEXT = r"^0x[0-9a-fA-F]+\z"
HEX_PART = 13  # hex digits that fit the 53 exact bits of a double
# The labelled export's time format; its times are UTC.
LABELLED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def transfer_id(network: Column, transaction_hash: Column, input_position: Column, output_position: Column) -> Column:
    """Stable transfer key: hex SHA-256 of 'network|hash|input|output' (positions in decimal).

    The same raw transfer gets the same id on every run, order and layout, so re-ingesting is idempotent.
    A NULL part gives a NULL id rather than a colliding one.
    """
    sep = F.lit("|")
    text = F.concat(
        network,
        sep,
        transaction_hash,
        sep,
        input_position.cast("string"),
        sep,
        output_position.cast("string"),
    )
    return F.sha2(text, 256)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the Unix epoch, rounded down; independent of the session time zone."""
    return F.unix_seconds(ts)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is positive, else 0 (ANSI-safe)."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def parse_bigint(text: Column) -> Column:
    """Integer text to BIGINT; anything else (empty, 'n/a', '21000.0x', out of range) is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Decimal or exponent text to DOUBLE; anything else is NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_utc_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' read as UTC whatever the session zone; anything else is NULL."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(LABELLED_TIME_FORMAT))


def _hex_digits(text: Column) -> Column:
    """The digits without leading zeros; NULL if the text is no hex quantity."""
    return F.when(text.rlike(HEX_TEXT), F.ltrim(F.substring(text, F.lit(3), F.length(text)), F.lit("0")))


def hex_bigint(text: Column) -> Column:
    """A hex quantity as BIGINT; NULL if it is none or does not fit."""
    digits = _hex_digits(text)
    return F.when(digits == "", F.lit(0).cast("bigint")).when(F.length(digits) <= 16, F.conv(digits, 16, 10).try_cast("bigint"))


def hex_double(text: Column) -> Column:
    """A hex quantity of any length as the nearest DOUBLE; NULL if it is none.

    The first 26 digits are added up in two exact halves, rounding once.  Later digits matter only if they break a tie, for
    which it is enough that the last bit tells whether any of them is set.
    """
    digits = _hex_digits(text)

    def part(start: int) -> Column:
        return F.coalesce(F.conv(F.nullif(F.substring(digits, start, HEX_PART), F.lit("")), 16, 10).cast("bigint"), F.lit(0))

    first, second = part(1), part(HEX_PART + 1)
    second_width = F.greatest(F.least(F.length(digits) - HEX_PART, F.lit(HEX_PART)), F.lit(0))
    rest = F.substring(digits, F.lit(2 * HEX_PART + 1), F.length(digits))
    second = second.bitwiseOR(F.when(F.ltrim(rest, F.lit("0")) != "", F.lit(1)).otherwise(0))
    leading = first.cast("double") * F.pow(F.lit(16.0), second_width) + second.cast("double")
    return F.when(digits.isNotNull(), leading * F.pow(F.lit(16.0), F.length(rest)))
