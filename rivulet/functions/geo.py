"""Location columns over the ``geo`` struct ([latitude, longitude])."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in kilometres for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def lat(geo: Column) -> Column:
    return F.get(geo.getField("coordinates"), 0)


def lon(geo: Column) -> Column:
    return F.get(geo.getField("coordinates"), 1)


def place_number(la: Column, lo: Column) -> Column:
    """A place's number on a space-filling curve (Morton order), about 600 m by 300 m each; null off the map.

    It grows with latitude and with longitude, so the numbers in a box lie between those of its lowest and
    highest corner.
    """
    def spread(x: Column) -> Column:
        """The 16 bits of ``x`` at every other place."""
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
        return x

    rows = F.floor((la + 90) / 180 * 65535).cast("long")
    columns = F.floor((lo + 180) / 360 * 65535).cast("long")
    return F.when(la.between(-90.0, 90.0) & lo.between(-180.0, 180.0), F.shiftleft(spread(rows), 1).bitwiseOR(spread(columns)))


def usable(geo: Column) -> Column:
    """True for exactly two non-null numbers in range, not both zero; type is ignored."""
    coords = geo.getField("coordinates")
    la, lo = lat(geo), lon(geo)
    return F.coalesce(
        geo.isNotNull()
        & coords.isNotNull()
        & (F.size(coords) == 2)
        & la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
        & ~((la == 0.0) & (lo == 0.0)),
        F.lit(False),
    )


def problem(geo: Column) -> Column:
    """First reason a present ``geo`` is unusable, null when it is fine or absent."""
    coords = geo.getField("coordinates")
    la, lo = lat(geo), lon(geo)
    return (
        F.when(geo.isNull(), F.lit(None))
        .when(coords.isNull(), F.lit("no_coordinates"))
        .when(F.size(coords) != 2, F.lit("wrong_length"))
        .when(la.isNull() | lo.isNull(), F.lit("null_element"))
        .when(~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((la == 0.0) & (lo == 0.0), F.lit("zero_point"))
        .when(F.coalesce(geo.getField("type") != F.lit("Point"), F.lit(True)), F.lit("bad_type"))
        .cast("string")
    )


def distance_km(la: Column, lo: Column, centre_lat: float, centre_lon: float) -> Column:
    """Great-circle (haversine) distance in km from a fixed centre."""
    p1, p2 = F.radians(F.lit(centre_lat)), F.radians(la)
    dphi = F.radians(la - F.lit(centre_lat))
    dlmb = F.radians(lo - F.lit(centre_lon))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
