"""Schemas and fixed values of cell-tower exports.

An export (the full snapshot ``cell_towers.csv`` or one daily diff file) has
fourteen columns that bind by position.  Cleaning keeps four of them; the
coverage grading uses the constants below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen raw export columns, in file order, with their Spark types.
RAW_FIELDS = [
    ("radio", T.StringType()),
    ("mcc", T.IntegerType()),
    ("net", T.IntegerType()),
    ("area", T.IntegerType()),
    ("cell", T.IntegerType()),
    ("unit", T.IntegerType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("range", T.IntegerType()),
    ("samples", T.IntegerType()),
    ("changeable", T.IntegerType()),
    ("created", T.IntegerType()),
    ("updated", T.IntegerType()),
    ("averageSignal", T.IntegerType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
# The same columns, all read as text, for landing files untouched.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS])

INTEGER_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType)]

# Columns of a cleaned tower row, in stored order.
TOWER_COLUMNS = ["radio", "lat", "lon", "range"]

# Columns that name one physical tower.
TOWER_KEY = ["radio", "mcc", "net", "area", "cell"]

# Radios that have a serving table, in display order.
SERVED_RADIOS = ("GSM", "UMTS", "CDMA", "LTE")

# Radio value that cleaning removes (compared exactly, case-sensitive).
EXCLUDED_RADIO = "NR"

# Grade limits on the rounded mean range, inclusive, the same for every radio.
POOR_MAX_RANGE = 1000
MEDIUM_MAX_RANGE = 1500

# Half-width of the lookup box, in degrees.
BOX_HALF_WIDTH = 1

# File names of the exports.
SNAPSHOT_FILE_NAME = "cell_towers.csv"
DIFF_FILE_TEMPLATE = "diff-cell-export-{date}-T000000.csv"
