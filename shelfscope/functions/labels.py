"""Display labels for report figures, built from Spark built-ins.

``format_number`` rounds half-even like Python's string formatting does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.parsing import col_of


def currency_label(c) -> Column:
    """'$1,234.50': two decimals with thousands separators."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, 2)))


def axis_currency_label(c) -> Column:
    """'$12' from 1 up (no decimals), else '$0.58'."""
    c = col_of(c)
    whole = F.replace(F.format_number(c, 0), F.lit(","), F.lit(""))
    cents = F.replace(F.format_number(c, 2), F.lit(","), F.lit(""))
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.when(c >= 1, whole).otherwise(cents)))


def short_count_label(c) -> Column:
    """'3.4M' from a million, '1.2K' from a thousand, else the whole number."""
    c = col_of(c).cast("double")
    def one(x):
        return F.replace(F.format_number(x, 1), F.lit(","), F.lit(""))
    return (F.when(c >= 1e6, F.concat(one(c / 1e6), F.lit("M")))
            .when(c >= 1e3, F.concat(one(c / 1e3), F.lit("K")))
            .when(c.isNotNull(), F.replace(F.format_number(c, 0), F.lit(","), F.lit(""))))


def percent_label(c) -> Column:
    """'12.3%' from a value already in percent."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.concat(F.replace(F.format_number(c, 1), F.lit(","), F.lit("")), F.lit("%")))
