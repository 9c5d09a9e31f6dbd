"""Physical plans: range joins run as equi-joins, no Python UDFs, pruning and
pushdown reach the scans."""

from __future__ import annotations

import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellgauge.operators import spatial
from cellgauge.sources import store, tables


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_boxes_take_few_places(spark):
    """Each place of a box is shuffled, so the answers for many points cost as much as their boxes have places."""
    steps = spark.range(1000).select((F.col("id") * Decimal("0.001")).cast("decimal(9,6)").alias("x"))
    points = steps.select("x", (F.col("x") + Decimal("0.0005")).cast("decimal(9,6)").alias("y"))
    places = spatial._box_places(spatial._with_edges(points, "x", "y", 1))
    assert places.count() < 45 * 1000
