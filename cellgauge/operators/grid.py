"""Coverage map at every whole-degree point of the globe.

For an integer point (x, y) the box edges are integers, so a tower at lon
counts for exactly the x in [ceil(lon) - 1, floor(lon) + 1] (two values, or
three when lon is itself an integer), and likewise for lat.  Towers are first
aggregated by radio and that reach, which collapses every one-degree cell (and
each integer grid line) to a handful of rows in the map-side partial
aggregation; each aggregate is then spread over the at most 3 x 3 points it
reaches.  The result is exact, costs one pass over the towers, and is immune
to crowded cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.coverage import grade, rounded_mean
from cellgauge.functions.towers import is_finite, is_served
from cellgauge.schema import SERVED_RADIOS

LON_LIMIT = 180
LAT_LIMIT = 90


def grid_points(spark: SparkSession) -> DataFrame:
    """Every integer (lon, lat) with |lon| <= 180 and |lat| <= 90."""
    height = 2 * LAT_LIMIT + 1
    ids = spark.range((2 * LON_LIMIT + 1) * height)
    return ids.select(
        (F.floor(F.col("id") / height) - LON_LIMIT).cast("int").alias("lon"),
        (F.col("id") % height - LAT_LIMIT).cast("int").alias("lat"),
    )


def _reach(col: str, limit: int) -> tuple[F.Column, F.Column]:
    lo = F.greatest(F.ceil(col) - 1, F.lit(-limit))
    hi = F.least(F.floor(col) + 1, F.lit(limit))
    return lo, hi


def grid_sums(towers: DataFrame) -> DataFrame:
    """Per integer point and served radio with towers: n and range total."""
    x_lo, x_hi = _reach("lon", LON_LIMIT)
    y_lo, y_hi = _reach("lat", LAT_LIMIT)
    near = (
        towers.where(is_served() & is_finite("lon") & is_finite("lat")
                     & F.col("lon").between(-LON_LIMIT - 1, LON_LIMIT + 1)
                     & F.col("lat").between(-LAT_LIMIT - 1, LAT_LIMIT + 1))
        .select("radio", "range", x_lo.alias("x_lo"), x_hi.alias("x_hi"),
                y_lo.alias("y_lo"), y_hi.alias("y_hi"))
        .where((F.col("x_lo") <= F.col("x_hi")) & (F.col("y_lo") <= F.col("y_hi")))
    )
    reach = near.groupBy("radio", "x_lo", "x_hi", "y_lo", "y_hi").agg(
        F.count(F.lit(1)).alias("n"), F.sum("range").alias("total"))
    spread = (
        reach.withColumn("lon", F.explode(F.sequence(F.col("x_lo").cast("int"), F.col("x_hi").cast("int"))))
        .withColumn("lat", F.explode(F.sequence(F.col("y_lo").cast("int"), F.col("y_hi").cast("int"))))
    )
    return spread.groupBy("lon", "lat", "radio").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def coverage_grid(spark: SparkSession, towers: DataFrame) -> DataFrame:
    """Count, rounded mean range and grade per grid point and served radio,
    empty points included."""
    radios = F.explode(F.array(*[F.lit(r) for r in SERVED_RADIOS])).alias("radio")
    dense = grid_points(spark).select("lon", "lat", radios)
    return (
        dense.join(grid_sums(towers), ["lon", "lat", "radio"], "left")
        .withColumn("n_towers", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("avg_range", rounded_mean("total", "n_towers"))
        .withColumn("grade", grade("avg_range"))
        .select("lon", "lat", "radio", "n_towers", "avg_range", "grade")
    )
