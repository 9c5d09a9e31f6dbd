"""Page views rebuilt from the request log.

A page view is a run of requests at one point, each at most two seconds after
the one before.  A busy point may hold a large part of the log, so its requests
are ordered hour by hour, in separate tasks.  What an hour needs to know of
earlier ones - when the last request came and when the view that is still open
began - comes from one summary row per point and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.coverage import grade, rounded_mean
from cellgauge.operators.spatial import box_totals
from cellgauge.schema import SERVED_RADIOS

MAX_GAP_SECONDS = 2


def find_page_views(requests: DataFrame) -> DataFrame:
    """Runs of requests (lon, lat, radio, requested_at): lon, lat, started_at, n_requests and asked_<RADIO>."""
    point = ["lon", "lat"]
    rows = requests.withColumn("hour", F.floor(F.unix_micros("requested_at") / F.lit(3_600_000_000)))
    gap = F.expr(f"INTERVAL {MAX_GAP_SECONDS} SECONDS")
    hours = Window.partitionBy(*point).orderBy("hour")
    within = Window.partitionBy(*point, "hour").orderBy("requested_at")

    last = (rows.groupBy(*point, "hour").agg(F.max("requested_at").alias("last"))
            .select(*point, "hour", F.lag("last").over(hours).alias("last_before")))
    begins = (
        rows.join(last, [*point, "hour"])
        .withColumn("before", F.coalesce(F.lag("requested_at").over(within), "last_before"))
        .withColumn("begin", F.when(F.col("before").isNull() | (F.col("requested_at") > F.col("before") + gap),
                                    F.col("requested_at")))
        .withColumn("begun", F.max("begin").over(within))
    )
    still_open = (begins.groupBy(*point, "hour").agg(F.max("begin").alias("begin"))
                  .select(*point, "hour", F.max("begin").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("open")))
    return (
        begins.join(still_open, [*point, "hour"])
        .groupBy(*point, F.coalesce("begun", "open").alias("started_at"))
        .agg(F.count(F.lit(1)).alias("n_requests"),
             *[F.max(F.col("radio") == radio).alias(f"asked_{radio}") for radio in SERVED_RADIOS])
    )


def graded_page_views(parsed: DataFrame, towers: DataFrame) -> DataFrame:
    """Page views of the valid requests, with the grade of each radio that they asked for.

    Output: lon, lat, started_at, n_requests and a column for each served radio, which is NULL when
    the view has no valid request for it.  ``parsed`` has one row for each request.
    """
    valid = parsed.where(F.col("reason") == "ok")
    views = find_page_views(valid.select("lon", "lat", "radio", "requested_at"))
    totals = box_totals(valid.select(F.col("lon").alias("x"), F.col("lat").alias("y")), towers)
    shown = [F.when(F.col(f"asked_{radio}"), grade(rounded_mean(f"total_{radio}", f"n_{radio}"))).alias(radio)
             for radio in SERVED_RADIOS]
    return (views.join(totals, (F.col("lon") == F.col("x")) & (F.col("lat") == F.col("y")), "left")
            .select("lon", "lat", "started_at", "n_requests", *shown))
