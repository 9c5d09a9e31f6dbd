"""Approximate statistics with stated error bounds, in one pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.towers import is_served
from cellgauge.schema import SERVED_RADIOS

# percentile_approx accuracy: rank error at most n / accuracy (here 0.01 %).
QUANTILE_ACCURACY = 10000
# Size of the distinct-count sketch.
SKETCH_ENTRIES_LOG2 = 16


def range_quantiles(towers: DataFrame) -> DataFrame:
    """Per served radio (all four present): exact row count and approximate
    50th, 90th and 99th percentile of range.

    One global aggregate with a conditional sketch per radio: no shuffle of the
    rows, and a radio without rows still appears with NULL quantiles.
    """
    served = towers.where(is_served())
    aggs = []
    for radio in SERVED_RADIOS:
        hit = F.col("radio") == F.lit(radio)
        aggs.append(F.count_if(hit).alias(f"n_{radio}"))
        aggs.append(F.percentile_approx(F.when(hit, F.col("range")), [0.5, 0.9, 0.99],
                                        QUANTILE_ACCURACY).alias(f"q_{radio}"))
    per_radio = F.explode(F.array(*[
        F.struct(F.lit(r).alias("radio"), F.col(f"n_{r}").alias("n_rows"), F.col(f"q_{r}").alias("q"))
        for r in SERVED_RADIOS
    ]))
    return served.agg(*aggs).select(per_radio.alias("s")).select(
        "s.radio", "s.n_rows",
        F.col("s.q")[0].alias("p50"), F.col("s.q")[1].alias("p90"), F.col("s.q")[2].alias("p99"))


def distinct_towers(towers_raw: DataFrame) -> DataFrame:
    """Per exact radio value: exact row count and the number of distinct
    towers (mcc, net, area, cell all present), within 2 %.

    A theta sketch of 2**16 entries is exact up to that many towers and has a
    relative standard deviation of 0.4 % beyond.
    """
    tower = F.array("mcc", "net", "area", "cell")
    complete = F.when(~F.exists(tower, lambda part: part.isNull()), tower)
    return towers_raw.groupBy("radio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(complete, SKETCH_ENTRIES_LOG2)), F.lit(0))
        .cast("long").alias("n_towers"))
