"""Display helpers for shared charts: masked values and log scaling.

Masking is for display only and is not anonymisation: the log value shown
beside a mask reveals the order of magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_amount(value: Column) -> Column:
    """Mask a decimal or double for display.

    NULL stays NULL and zero is ``'0'``. Otherwise the value is rounded half up
    to 2 places, its sign and the first 2 digits of its integer part are kept,
    the other integer digits become ``*`` and the decimals ``**``:
    12345.67 -> ``12***.**``, -12345.67 -> ``-12***.**``, 7.5 -> ``7.**``,
    999.999 -> ``10**.**``.
    """
    # Round half up on decimals: the text of the rounded magnitude, e.g. "12345.67".
    text = F.round(F.abs(value).cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")
    # Every character of the integer part after the first two becomes '*'.
    integer_part = F.regexp_replace(F.substring_index(text, ".", 1), "(?<=..).", "*")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value == 0, F.lit("0"))
            .otherwise(F.concat(sign, integer_part, F.lit(".**"))))


def mask_count(value: Column) -> Column:
    """Mask a count: its first character plus one ``*`` (1234 -> ``1*``, -12 -> ``-*``)."""
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value == 0, F.lit("0"))
            .otherwise(F.concat(F.substring(text, 1, 1), F.lit("*"))))


def log_scale(value: Column) -> Column:
    """``log10(value + 1)`` for positive values; 0 for zero, negatives and NULL."""
    return F.when(value > 0, F.log10(value.cast("double") + F.lit(1.0))).otherwise(F.lit(0.0))
