"""Range estimates for exported rows whose range is missing.

Such rows are otherwise complete (radio, position) but cleaning drops them.
Their range is predicted from known towers nearby: the median range of the
same radio in the same one-degree cell, else in the same country (mcc), else
of the radio anywhere, else of all towers.  A level is used only when it rests
on at least ``min_support`` known rows.  Medians come from mergeable quantile
sketches (``percentile_approx``), so every level is one grouped aggregation
with partial aggregation, whatever the size of a cell or a country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.towers import is_finite, is_kept
from cellgauge.schema import EXCLUDED_RADIO

MEDIAN_ACCURACY = 1000
MIN_SUPPORT = 5


def is_kept_without_range() -> F.Column:
    """The cleaning test with the range condition left out."""
    return (
        F.col("radio").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~F.isnan("lat") & ~F.isnan("lon") & (F.col("radio") != F.lit(EXCLUDED_RADIO))
    )


def _cells(df: DataFrame) -> DataFrame:
    return (df.withColumn("cx", F.when(is_finite("lon"), F.floor("lon")))
            .withColumn("cy", F.when(is_finite("lat"), F.floor("lat"))))


def _median_by(known: DataFrame, keys: list[str], level: str) -> DataFrame:
    return known.groupBy(*keys).agg(
        F.percentile_approx("range", 0.5, MEDIAN_ACCURACY).alias(f"m_{level}"),
        F.count(F.lit(1)).alias(f"n_{level}"),
    )


def predict_missing_range(raw: DataFrame, known_raw: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Rows of ``raw`` with a missing range, each with ``predicted_range``,
    the level it came from (``basis``) and the number of known rows behind it.

    ``known_raw`` supplies the towers with a range (kept rows only are used).
    """
    known = _cells(known_raw.where(is_kept()).select("radio", "mcc", "lat", "lon", "range"))
    by_cell = _median_by(known.where(F.col("cx").isNotNull() & F.col("cy").isNotNull()),
                         ["radio", "cx", "cy"], "cell")
    by_country = _median_by(known.where(F.col("mcc").isNotNull()), ["radio", "mcc"], "country")
    by_radio = _median_by(known, ["radio"], "radio")
    overall_median = known.select(F.percentile_approx("range", 0.5, MEDIAN_ACCURACY)).scalar()
    overall_n = known.select(F.count(F.lit(1))).scalar()

    missing = _cells(raw.where(F.col("range").isNull() & is_kept_without_range()))
    joined = (
        missing.join(by_cell, ["radio", "cx", "cy"], "left")
        .join(by_country, ["radio", "mcc"], "left")
        .join(by_radio, ["radio"], "left")
    )
    levels = [("cell", "m_cell", "n_cell"), ("country", "m_country", "n_country"),
              ("radio", "m_radio", "n_radio")]
    pick = F.when(F.lit(False), F.lit(None))
    basis = F.when(F.lit(False), F.lit(None))
    support = F.when(F.lit(False), F.lit(None))
    for name, m, n in levels:
        ok = F.col(n) >= F.lit(min_support)
        pick = pick.when(ok, F.col(m))
        basis = basis.when(ok, F.lit(name))
        support = support.when(ok, F.col(n))
    pick = pick.otherwise(overall_median)
    basis = basis.otherwise(F.lit("all"))
    support = support.otherwise(overall_n)
    cols = [c for c in raw.columns if c != "range"]
    return joined.select(*cols, pick.cast("int").alias("predicted_range"),
                         basis.alias("basis"), support.cast("long").alias("n_basis"))
