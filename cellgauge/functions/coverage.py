"""Column expressions of the coverage lookup: box edges, rounded mean, grade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.schema import BOX_HALF_WIDTH, MEDIUM_MAX_RANGE, POOR_MAX_RANGE

# Digits the mean keeps after the decimal point.
MEAN_SCALE = 4


def box_edge(point: Column | str, offset: int) -> Column:
    """``point + offset`` computed exactly in decimal, then turned into a double.

    Adding in doubles would move edges (1.1 - 1 is not 0.1 in binary), so the
    decimal sum is formed first and only the result is converted.
    """
    p = F.col(point) if isinstance(point, str) else point
    return (p + F.lit(offset).cast("decimal(10,0)")).cast("double")


def box_bounds(x: str, y: str, half: int = BOX_HALF_WIDTH) -> list[Column]:
    """lon_min, lon_max, lat_min, lat_max of the square box around (x, y)."""
    return [
        box_edge(x, -half).alias("lon_min"),
        box_edge(x, half).alias("lon_max"),
        box_edge(y, -half).alias("lat_min"),
        box_edge(y, half).alias("lat_max"),
    ]


def rounded_mean(total: str, count: str) -> Column:
    """Column ``total`` / column ``count``, rounded half away from zero to four
    decimals, as a double; NULL when count is 0 or NULL.

    Integer division on decimal(38,0) keeps the rounding exact (a decimal
    quotient is cut to six places first, which can round twice): the result is
    floor((2|total|·10^4 + count) / (2·count)) ten-thousandths, signed.
    """
    s = f"CAST(`{total}` AS DECIMAL(38,0))"
    n = f"CAST(`{count}` AS DECIMAL(38,0))"
    scale = 10 ** MEAN_SCALE
    units = F.expr(f"(abs({s}) * {2 * scale} + {n}) div ({n} * 2)")
    signed = F.when(F.col(total) < 0, -units).otherwise(units)
    return F.when(F.col(count) > 0, signed.cast("double") / F.lit(float(scale)))


def label_no_coverage(avg: Column | str) -> Column:
    """The text 'None' (never NULL) for a missing mean: no tower in the box."""
    a = F.col(avg) if isinstance(avg, str) else avg
    return F.when(a.isNull(), F.lit("None"))


def grade(avg: Column | str) -> Column:
    """'None' for no towers, else 'Poor' up to 1000, 'Medium' up to 1500, 'Great' above."""
    a = F.col(avg) if isinstance(avg, str) else avg
    return (
        label_no_coverage(a)
        .when(a <= F.lit(POOR_MAX_RANGE), F.lit("Poor"))
        .when(a <= F.lit(MEDIUM_MAX_RANGE), F.lit("Medium"))
        .otherwise(F.lit("Great"))
    )
