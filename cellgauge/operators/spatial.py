"""Box range join between lookup points and towers.

A point (x, y) matches a tower when x-1 <= lon <= x+1 and y-1 <= lat <= y+1,
edges included, with the edges computed exactly in decimal.  Spark plans a bare
range condition as a nested-loop join, so the joins here are equi-joins on cells.

Counts and range totals (:func:`box_totals`, :func:`box_sums`) don't compare
towers one by one.  A degree of longitude is divided into 8 and into 64 parts,
and a box is made of the fewest such columns, about ten.  For each column
and degree of latitude there is one row with the totals of its 64 steps of
latitude, of which a box adds up those that it covers whole.  Where that takes
fewer columns, a box takes a larger one and subtracts what juts out.  Only in the
outermost 1/64 degree, which the box covers in part, are its towers tested
singly.  So one join answers sparse and crowded places alike: a box takes about
forty places, and each tower adds to three columns and to the two strips in
which a box edge could meet it.

The places of all boxes can be far more than the points they come from, so they
are shuffled and never broadcast.

Pairs of points and towers (:func:`box_pairs`) meet on one-degree cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.coverage import box_edge
from cellgauge.functions.towers import is_finite, is_served
from cellgauge.schema import BOX_HALF_WIDTH, SERVED_RADIOS

# Parts per degree, each 8 times the one before.  Powers of two keep the part of
# a coordinate exact.
SIDES = (1, 8, 64)
FINEST = SIDES[-1]
# Stands for the side along which towers are tested singly.
SINGLY = 0

_PLACE = ["side_x", "at_x", "side_y", "at_y"]


def _with_edges(points: DataFrame, x: str, y: str, half: int) -> DataFrame:
    """Points with their box edges; those with a NULL coordinate match nothing and are dropped."""
    return (
        points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .withColumn("lon_min", box_edge(x, -half))
        .withColumn("lon_max", box_edge(x, half))
        .withColumn("lat_min", box_edge(y, -half))
        .withColumn("lat_max", box_edge(y, half))
    )


def point_boxes(points: DataFrame, x: str = "x", y: str = "y",
                half: int = BOX_HALF_WIDTH) -> DataFrame:
    """Points with their box edges, one row per one-degree cell the box touches."""
    return (
        _with_edges(points, x, y, half)
        .withColumn("cx", F.explode(F.sequence(F.floor("lon_min"), F.floor("lon_max"))))
        .withColumn("cy", F.explode(F.sequence(F.floor("lat_min"), F.floor("lat_max"))))
    )


def _part(side: int, at: Column, sign: int = 1) -> Column:
    return F.struct(F.lit(side).alias("side"), at.cast("long").alias("at"), F.lit(sign).alias("sign"))


def _run(side: int, first: Column, end: Column, sign: int = 1) -> Column:
    """The parts of a size from ``first`` up to ``end``, which is not included."""
    return F.when(first < end, F.transform(F.sequence(first, end - 1), lambda at: _part(side, at, sign))).otherwise(
        F.array().cast("array<struct<side: int, at: bigint, sign: int>>"))


def _whole_parts(low: str, high: str) -> Column:
    """The fewest parts that make up an interval of two degrees or more, without its partly covered ends.

    Larger parts begin and end at the nearest boundary; what they lack is added in smaller
    ones (sign 1), and what they have too much is subtracted (sign -1).
    """
    first, end = F.ceil(F.col(low) * FINEST), F.floor(F.col(high) * FINEST)
    runs = []
    for side in reversed(SIDES[1:]):
        # The nearest boundaries of larger parts, counted in these.
        inner_first, inner_end = F.shiftright(first + 4, 3), F.shiftright(end + 4, 3)
        runs += [_run(side, first, inner_first * 8), _run(side, inner_first * 8, first, -1),
                 _run(side, inner_end * 8, end), _run(side, end, inner_end * 8, -1)]
        first, end = inner_first, inner_end
    return F.concat(*runs, _run(SIDES[0], first, end))


def _ends(low: str, high: str) -> Column:
    """The finest parts that an interval covers in part, or whose first place is its end."""
    first, last = F.floor(F.col(low) * FINEST), F.floor(F.col(high) * FINEST)
    return F.when(first == F.col(low) * FINEST, F.array(last)).otherwise(F.array(first, last))


def _box_places(boxes: DataFrame) -> DataFrame:
    """The places whose towers a box adds or subtracts: columns of whole parts, and the strips along its edges."""
    def pairs(xs: Column, ys: Column) -> Column:
        return F.flatten(F.transform(xs, lambda a: F.transform(ys, lambda b: F.struct(
            a["side"].alias("side_x"), a["at"].alias("at_x"), b["side"].alias("side_y"), b["at"].alias("at_y"),
            a["sign"].alias("sign")))))

    def strips(ends: Column) -> Column:
        return F.transform(ends, lambda at: _part(FINEST, at))

    def degrees(side: int, low: str, high: str) -> Column:
        return F.transform(F.sequence(F.floor(low), F.floor(high)), lambda at: _part(side, at))

    places = F.concat(
        pairs(_whole_parts("lon_min", "lon_max"), degrees(SIDES[0], "lat_min", "lat_max")),
        pairs(strips(_ends("lon_min", "lon_max")), degrees(SINGLY, "lat_min", "lat_max")),
        pairs(degrees(SINGLY, "lon_min", "lon_max"), strips(_ends("lat_min", "lat_max"))))
    return boxes.withColumn("place", F.explode(places)).select("*", "place.*").drop("place").withColumn("cx", _degree())


def _degree() -> Column:
    """The degree of longitude in which a place lies."""
    return F.floor(F.col("at_x") / F.greatest(F.col("side_x"), F.lit(1)))


def tower_totals(towers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Served towers with finite coordinates and a range, added up for every place that a box may take.

    Output: radio, the ``by`` columns, the place (side_x, at_x, side_y, at_y), cx (its degree of
    longitude), lon, lat, n and total (of the ranges), and steps.  Places along a box edge have a row
    for each position.  Columns of whole parts have one row, without a position; its steps hold
    n and total of each 1/64 degree of latitude that has towers.
    """
    by = by or []
    served = towers.where(is_served() & is_finite("lon") & is_finite("lat") & F.col("range").isNotNull())

    # Both kinds of places are made from these, so the towers are read and shuffled once.
    positions = served.groupBy("radio", *by, "lon", "lat").agg(F.count(F.lit(1)).alias("n"), F.sum("range").alias("total"))

    def part(side: int, coordinate: str) -> Column:
        return F.floor(F.col(coordinate) * (side or 1)).cast("long")

    def at_places(sides: list[tuple[int, int]]) -> DataFrame:
        places = [F.struct(F.lit(a).alias("side_x"), part(a, "lon").alias("at_x"), F.lit(b).alias("side_y"), part(b, "lat").alias("at_y"))
                  for a, b in sides]
        return positions.select("*", F.explode(F.array(*places)).alias("place")).select("*", "place.*").drop("place")

    keys = ["radio", *by, *_PLACE]
    columns = (at_places([(side, SIDES[0]) for side in SIDES])
               .groupBy(*keys, F.floor(F.col("lat") * FINEST).alias("step"))
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).groupBy(*keys)
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                    F.collect_list(F.struct("step", "n", "total")).alias("steps")))
    strips = at_places([(FINEST, SINGLY), (SINGLY, FINEST)])
    return strips.unionByName(columns, allowMissingColumns=True).withColumn("cx", _degree())


def near_points(totals: DataFrame, points: DataFrame, x: str = "x", half: int = BOX_HALF_WIDTH) -> DataFrame:
    """The rows of :func:`tower_totals` in the degrees of longitude that the points' boxes touch."""
    degrees = points.where(F.col(x).isNotNull()).select(
        F.explode(F.sequence(F.floor(box_edge(x, -half)), F.floor(box_edge(x, half)))).alias("cx")).distinct()
    # A coordinate has three digits before the point, so these are about two thousand rows at most.
    return totals.join(F.broadcast(degrees), "cx", "left_semi")


def _in_box() -> Column:
    return (
        F.col("lon").between(F.col("lon_min"), F.col("lon_max"))
        & F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
    )


def _whole_range(low: str, high: str) -> tuple[Column, Column]:
    """The first finest part that an interval covers whole, and the first one after those."""
    return F.ceil(F.col(low) * FINEST), F.floor(F.col(high) * FINEST)


def _covered() -> Column:
    """``n`` and ``total`` of a place; of a column, of its steps of latitude that the box covers whole."""
    def both(n: Column, total: Column) -> Column:
        return F.struct(n.cast("long").alias("n"), total.cast("long").alias("total"))

    some = F.aggregate("steps", both(F.lit(0), F.lit(0)), lambda sums, step: F.when(
        (step["step"] >= F.col("first_step")) & (step["step"] < F.col("end_step")),
        both(sums["n"] + step["n"], sums["total"] + step["total"])).otherwise(sums))
    whole = (F.col("first_step") <= F.col("at_y") * FINEST) & (F.col("end_step") >= (F.col("at_y") + 1) * FINEST)
    return F.when(F.col("steps").isNull() | whole, both(F.col("n"), F.col("total"))).otherwise(some)


def _contributions(points: DataFrame, totals: DataFrame, x: str, y: str, by: list[str], half: int) -> DataFrame:
    """Rows (x, y, radio, ``by``, n, total) whose sums are the box totals of the distinct points."""
    places = _box_places(_with_edges(points.select(x, y).distinct(), x, y, half))
    # A point has many places.  Of its box, each is shuffled with what it needs: columns with
    # the steps of latitude, and the strips, where towers are tested singly, with the edges.
    strip = (F.col("side_x") == SINGLY) | (F.col("side_y") == SINGLY)
    first, end = _whole_range("lat_min", "lat_max")
    places = places.select(x, y, "cx", *_PLACE, "sign", F.when(~strip, first).alias("first_step"), F.when(~strip, end).alias("end_step"),
                           *[F.when(strip, F.col(edge)).alias(edge) for edge in ("lon_min", "lon_max", "lat_min", "lat_max")])
    # A tower in the strips along both axes counts for the one along the longitude only.
    first, end = _whole_range("lon_min", "lon_max")
    singly = _in_box() & ((F.col("side_y") == SINGLY) | F.floor(F.col("lon") * FINEST).between(first, end - 1))
    found = places.hint("merge").join(totals, ["cx", *_PLACE]).where(F.col("lon").isNull() | singly)
    return found.select(x, y, "radio", *by, "sign", _covered().alias("covered")).select(
        x, y, "radio", *by, *[(F.col("sign") * F.col(f"covered.{name}")).alias(name) for name in ("n", "total")])


def box_totals(points: DataFrame, towers: DataFrame, x: str = "x", y: str = "y",
               half: int = BOX_HALF_WIDTH) -> DataFrame:
    """Per distinct point, the tower count and range total of each served radio.

    ``points`` holds the point columns ``x`` and ``y`` (decimals); repeated
    points are collapsed first, so a heavily probed place costs one lookup.
    Output: x, y, then n_<RADIO> and total_<RADIO> for each served radio.
    Points whose box holds no served tower do not appear.
    """
    return box_totals_from_places(points, tower_totals(towers), x, y, half)


def box_totals_from_places(points: DataFrame, totals: DataFrame, x: str = "x", y: str = "y",
                           half: int = BOX_HALF_WIDTH) -> DataFrame:
    """:func:`box_totals` against towers already added up by :func:`tower_totals`.

    Long-running jobs store these totals partitioned by ``cx``, and take with :func:`near_points` only
    the longitudes that a few points touch.
    """
    sums = []
    for radio in SERVED_RADIOS:
        hit = F.col("radio") == F.lit(radio)
        sums.append(F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0))).alias(f"n_{radio}"))
        sums.append(F.sum(F.when(hit, F.col("total")).otherwise(F.lit(0))).alias(f"total_{radio}"))
    found = sum(F.col(f"n_{radio}") for radio in SERVED_RADIOS) > 0
    return _contributions(points, totals, x, y, [], half).groupBy(x, y).agg(*sums).where(found)


def box_sums(points: DataFrame, towers: DataFrame, x: str = "x", y: str = "y",
             by: list[str] | None = None, half: int = BOX_HALF_WIDTH) -> DataFrame:
    """Long form of :func:`box_totals`: per distinct point, served radio and
    the towers' ``by`` columns, the count ``n`` and range ``total``.

    Only combinations with at least one tower appear.
    """
    by = by or []
    return (_contributions(points, tower_totals(towers, by), x, y, by, half)
            .groupBy(x, y, "radio", *by).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where(F.col("n") > 0))


def box_pairs(points: DataFrame, towers: DataFrame, x: str = "x", y: str = "y",
              half: int = BOX_HALF_WIDTH) -> DataFrame:
    """Every (point row, tower row) pair with the tower inside the point's box.

    Towers are served radios with finite coordinates; a duplicated tower row
    gives one pair per copy.  Output: the point's columns plus radio, lat, lon,
    range of the tower.
    """
    point_cols = points.columns
    boxes = point_boxes(points, x, y, half)
    cells = (
        towers.where(is_served() & is_finite("lon") & is_finite("lat"))
        .select("radio", "lat", "lon", "range")
        .withColumn("cx", F.floor("lon"))
        .withColumn("cy", F.floor("lat"))
    )
    return (
        boxes.join(cells, ["cx", "cy"])
        .where(_in_box())
        .select(*point_cols, "radio", "lat", "lon", "range")
    )
