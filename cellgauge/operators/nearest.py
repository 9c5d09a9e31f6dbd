"""The nearest tower of each radio, however far it is.

The search goes down a tree of cells.  Cells are cubes around the unit sphere,
each cut into 8 x 8 x 8 smaller ones at the next level, and each knows the box
that its towers fill, to a sixteenth of its width.  That takes one number for each
cell, so little is shuffled though most of the smallest cells hold one tower only.
For a point, a cell's box tells how near and how far
its nearest tower can be.  At every level, cells that begin farther away than
another one ends are left out, so only a few stay, whether the point lies in a
city or in the open sea.  Only the towers of the last cells are compared one
by one.  A level is one equi-join on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.sphere import distance_m, on_globe, unit_vector
from cellgauge.schema import SERVED_RADIOS
from cellgauge.session import cut

# Cells of the last level are 2 / 8^5 of the earth's radius wide, about 390 metres.
LEVELS, LEVEL_BITS = 5, 3
# Along each axis, a cell knows which of its 16 slots hold towers.
SLOT_BITS = 4
SLOTS = 1 << SLOT_BITS
_SPOT_BITS = LEVELS * LEVEL_BITS + SLOT_BITS
# Distances that differ by less than this count as equal.
SAME_DISTANCE_M = 0.01
# The same on the unit sphere, with room for rounding.
_SLACK = 4e-9


def _packed(parts: list[Column], bits: int) -> Column:
    """Whole numbers of so many bits as one number, the first one in front."""
    packed = F.lit(0).cast("long")
    for part in parts:
        packed = F.shiftleft(packed, bits).bitwiseOR(part)
    return packed


def _unpacked(packed: str, bits: int) -> list[Column]:
    """The three numbers of :func:`_packed`."""
    return [F.shiftright(packed, bits * place).bitwiseAND(F.lit((1 << bits) - 1)) for place in (2, 1, 0)]


def _spot() -> Column:
    """The slot of the last level in which the unit vector ``at`` lies, as one number."""
    side = 1 << _SPOT_BITS
    return _packed([F.least(F.floor((F.col(f"at.{axis}") + 1) * (side / 2)).cast("long"), F.lit(side - 1)) for axis in "xyz"],
                   _SPOT_BITS)


def _cell(level: int) -> Column:
    """The cell of a ``spot``, as one number."""
    bits = LEVEL_BITS * level
    return _packed([F.shiftright(at, _SPOT_BITS - bits) for at in _unpacked("spot", _SPOT_BITS)], bits)


def _outer(level: int) -> Column:
    """The cell of the level before in which the cell ``inner`` lies; 0 for the whole globe."""
    bits = LEVEL_BITS * level
    return _packed([F.shiftright(at, LEVEL_BITS) for at in _unpacked("inner", bits)], bits - LEVEL_BITS)


def _slots(level: int) -> Column:
    """A bit for the slot of a ``spot`` in its cell, along each axis."""
    unused = _SPOT_BITS - SLOT_BITS - LEVEL_BITS * level
    slots = [F.shiftright(at, unused).bitwiseAND(F.lit(SLOTS - 1)).cast("int") for at in _unpacked("spot", _SPOT_BITS)]
    return _packed([F.call_function("shiftleft", F.lit(1).cast("long"), slot) for slot in slots], SLOTS)


def _bounds(level: int) -> tuple[Column, Column]:
    """How near to ``point`` and how far from it the nearest tower in the ``slots`` of a cell can be, as straight lines."""
    near = far = F.lit(0.0)
    width = 2 / (SLOTS << LEVEL_BITS * level)
    for axis, at, slots in zip("xyz", _unpacked("inner", LEVEL_BITS * level), _unpacked("slots", SLOTS)):
        first = F.bit_count(slots.bitwiseAND(-slots) - 1)
        last = F.length(F.bin(slots)) - 1
        low = (at * SLOTS + first) * width - 1 - F.col(f"point.{axis}")
        high = F.col(f"point.{axis}") - ((at * SLOTS + last + 1) * width - 1)
        near = near + F.pow(F.greatest(low, high, F.lit(0.0)), F.lit(2))
        far = far + F.pow(F.greatest(-low, -high), F.lit(2))
    return F.sqrt(near), F.sqrt(far)


def nearest_towers(points: DataFrame, towers: DataFrame, x: str = "plon", y: str = "plat") -> DataFrame:
    """For each point row and served radio, the distance to the nearest tower and whether its range reaches.

    ``towers`` has radio, lat, lon and range.  Output: the point's columns, radio, distance_m and
    in_range; the last two are NULL when the radio has no tower or the point isn't on the globe.
    Among towers at the same distance, the one with the greatest range counts.  Towers beyond 180
    or 90 degrees are ignored.
    """
    positions = cut(
        towers.where(F.col("radio").isin(*SERVED_RADIOS) & on_globe("lon", "lat") & F.col("range").isNotNull())
        .groupBy("radio", "lon", "lat").agg(F.max("range").alias("range"))
        .withColumn("at", unit_vector(F.col("lon"), F.col("lat"))).select("radio", "range", "lon", "lat", _spot().alias("spot")))

    each = ["px", "py", "radio"]
    found = (points.where(on_globe(x, y)).select(F.col(x).alias("px"), F.col(y).alias("py")).distinct()
             .select("*", unit_vector(F.col("px"), F.col("py")).alias("point"), F.lit(0).cast("long").alias("cell"))
             .withColumn("radio", F.explode(F.array(*map(F.lit, SERVED_RADIOS)))))
    for level in range(1, LEVELS + 1):
        boxes = (positions.groupBy("radio", _cell(level).alias("inner")).agg(F.bit_or(_slots(level)).alias("slots"))
                 .withColumn("cell", _outer(level)))
        near, far = _bounds(level)
        found = (found.join(boxes, ["radio", "cell"]).select(*each, "point", "inner", near.alias("near"), far.alias("far"))
                 .withColumn("bound", F.min("far").over(Window.partitionBy(*each)))
                 .where(F.col("near") <= F.col("bound") + _SLACK)
                 .select(*each, "point", F.col("inner").alias("cell")))

    last = positions.select("radio", "range", "lon", "lat", _cell(LEVELS).alias("cell"))
    nearest = (found.join(last, ["radio", "cell"]).withColumn("at", unit_vector(F.col("lon"), F.col("lat")))
               .select(*each, "range", distance_m("point", "at").alias("distance_m"))
               .withColumn("least", F.min("distance_m").over(Window.partitionBy(*each)))
               .where(F.col("distance_m") < F.col("least") + SAME_DISTANCE_M)
               .groupBy(*each).agg(F.min("least").alias("distance_m"), F.max("range").alias("range")))
    asked = points.select("*", F.explode(F.array(*map(F.lit, SERVED_RADIOS))).alias("radio"))
    return (asked.join(nearest.withColumnRenamed("radio", "_radio"),
                       (F.col(x) == F.col("px")) & (F.col(y) == F.col("py")) & (F.col("radio") == F.col("_radio")), "left")
            .select(*points.columns, "radio", "distance_m", (F.col("range") >= F.col("distance_m")).alias("in_range")))
