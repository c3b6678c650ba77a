"""Format doubles as strings without scientific notation or thousands separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    concat,
    floor,
    format_number,
    format_string,
    get,
    greatest,
    length,
    lit,
    log10,
    log2,
    lpad,
    regexp_replace,
    repeat,
    replace,
    rint,
    rpad,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from crosstally.functions.columns import let


def two_decimals(value: Column) -> Column:
    """Format the exact binary value to two decimal places, rounding half to even.

    ``format_number`` emits only enough digits to identify a double, which loses cent precision from
    2**43 upwards. Such values are split into exact integer and fractional parts.
    """
    magnitude = F.abs(value)
    cents = floor(magnitude) * 100 + rint(magnitude % 1 * 100).cast("bigint")
    unsigned = when(
        magnitude < 2.0**53, regexp_replace(cents.cast("string"), "..$", ".$0")
    ).otherwise(concat(_format_exact_integer(magnitude), lit(".00")))
    signed = concat(when(value < 0, "-").otherwise(""), unsigned)
    is_large = (magnitude >= 2.0**43) & (magnitude < float("inf"))
    return when(is_large, signed).otherwise(replace(format_number(value, 2), lit(",")))


def shortest_decimal(value: Column) -> Column:
    """Return the shortest decimal string that round-trips to the same double. Integers end in ``.0``."""
    return let(
        value.cast("string"),
        lambda text: when(
            text.contains("E"), _expand_scientific_notation(_shortest_repr(value, text))
        ).otherwise(text),
    )


def _format_exact_integer(magnitude: Column) -> Column:
    """Format a very large double as an exact integer string.

    The value is a 53-bit significand times a power of two, so it is rebuilt by repeated doubling in 18-digit limbs.
    """
    exponent = greatest(floor(log2(magnitude)) - 54, lit(0)).cast("int")
    zero_limbs = array_repeat(
        lit(0).cast("bigint"), ceil(log10(magnitude) / 18).cast("int")
    )
    initial_limbs = array_append(zero_limbs, floor(magnitude / F.pow(2.0, exponent)))

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return limb * 2 % 10**18 + when(
                get(limbs, index + 1) >= 10**18 // 2, 1
            ).otherwise(0)

        return transform(limbs, double_with_carry)

    result = aggregate(array_repeat(lit(0), exponent), initial_limbs, double_limbs)
    padded = transform(result, lambda limb: lpad(limb.cast("string"), 18, "0"))
    return regexp_replace(array_join(padded, ""), "^0+", "")


def _shortest_repr(value: Column, text: Column) -> Column:
    """Drop the redundant digits that Java versions before 19 emit for some very large and very small doubles."""

    def format_if_lossless(precision: int) -> Column:
        candidate = format_string(f"%.{precision}E", value)
        return when(candidate.cast("double") == value, candidate)

    return when(
        length(text) > 18, coalesce(*map(format_if_lossless, (14, 15, 16)), text)
    ).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to plain decimal, e.g. ``-1.25E7`` to ``-12500000.0``."""

    def format_decimal(parts: Column) -> Column:
        digits = parts["digits"]
        point_pos = parts["point"]
        integer_part = when(point_pos > 0, rpad(digits, point_pos, "0")).otherwise("0")
        fraction = concat(
            repeat(lit("0"), -point_pos),
            substr(digits, greatest(point_pos, lit(0)) + 1),
        )
        return concat(
            parts["sign"],
            integer_part,
            lit("."),
            when(fraction == "", "0").otherwise(fraction),
        )

    def parse_parts(text: Column) -> Column:
        return struct(
            when(text.startswith("-"), "-").otherwise("").alias("sign"),
            regexp_replace(text, r"[-.]|0*E.*", "").alias("digits"),
            (substring_index(text, "E", -1).cast("int") + 1).alias("point"),
        )

    return let(let(scientific, parse_parts), format_decimal)
