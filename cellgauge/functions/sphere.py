"""Column expressions on the sphere: points as unit vectors, and distances.

Unit vectors have no seam: longitudes 180 and -180 and all longitudes of a pole
give the same point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def on_globe(lon: str, lat: str) -> Column:
    """True for a longitude from -180 to 180 with a latitude from -90 to 90."""
    return F.coalesce(F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90), F.lit(False))


def unit_vector(lon: Column, lat: Column) -> Column:
    """A struct (x, y, z) of the point's place on the unit sphere."""
    lon, lat = F.radians(lon.cast("double")), F.radians(lat.cast("double"))
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def distance_m(a: str, b: str) -> Column:
    """Great-circle distance in metres between two unit vectors.

    Exact to far less than a centimetre at every distance, for the same point and for opposite
    points too, where an arc cosine or an arc sine loses half its digits.
    """
    def norm(sign: int) -> Column:
        return F.sqrt(sum((F.pow(F.col(f"{a}.{k}") + sign * F.col(f"{b}.{k}"), F.lit(2)) for k in "xyz"), F.lit(0.0)))

    return F.atan2(norm(-1), norm(1)) * (2 * EARTH_RADIUS_M)
