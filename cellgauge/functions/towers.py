"""Column expressions over tower rows: cleaning tests and tower identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.schema import EXCLUDED_RADIO, SERVED_RADIOS, TOWER_KEY

POS_INF = float("inf")
NEG_INF = float("-inf")


def is_kept() -> Column:
    """True for rows that cleaning keeps.

    radio, lat, lon and range must be present, lat and lon must not be NaN,
    and radio must not be exactly the excluded radio.  A NULL radio fails the
    inequality as well.  Nothing else is checked.
    """
    return (
        F.col("radio").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("range").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lon")
        & (F.col("radio") != F.lit(EXCLUDED_RADIO))
    )


def drop_reason() -> Column:
    """Why cleaning drops a row: 'excluded_radio', 'missing_value', or NULL if kept."""
    excluded = F.col("radio").eqNullSafe(F.lit(EXCLUDED_RADIO))
    return (
        F.when(excluded, F.lit("excluded_radio"))
        .when(~F.coalesce(is_kept(), F.lit(False)), F.lit("missing_value"))
    )


def is_served(col: str = "radio") -> Column:
    """True when the radio has a serving table (exact match)."""
    return F.coalesce(F.col(col).isin(*SERVED_RADIOS), F.lit(False))


def is_finite(col: str) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c < F.lit(POS_INF)) & (c > F.lit(NEG_INF))


def has_tower_key() -> Column:
    """True when all five tower-identity columns are present."""
    cond = F.lit(True)
    for name in TOWER_KEY:
        cond = cond & F.col(name).isNotNull()
    return cond
