"""Weather column expressions: units, bins, cloud eighths and wind labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.timeops import col_

# Humidity classes 1-6: exclusive upper edges of classes 1 to 5 (fractions).
HUMIDITY_EDGES = [0.375, 0.5, 0.625, 0.75, 0.875]

# Cloud cover in eighths: a fraction counts the edges 1/16, 3/16, ..., 15/16 it reaches.
OKTA_EDGES = [(2 * k - 1) / 16 for k in range(1, 9)]

# Pressure bins 1-8 between 970 and 1060 hPa, width 11.25 hPa.
PRESSURE_LOW, PRESSURE_HIGH, PRESSURE_BINS = 970.0, 1060.0, 8

# Eight-point labels of the direction a wind blows to, by exclusive upper edge
# of the angle in degrees (-180, 180]; angles of 157.5 and above are W again.
WIND_LABEL_EDGES = [
    (-157.5, "W"), (-112.5, "SW"), (-67.5, "S"), (-22.5, "SE"),
    (22.5, "E"), (67.5, "NE"), (112.5, "N"), (157.5, "NW"),
]
WIND_LABEL_REST = "W"

# Ordinal codes of the wind labels used by the older model encoding.
WIND_ORDINAL = {"SW": 0, "S": 1, "SE": 2, "E": 3, "NE": 4, "N": 5, "NW": 6, "W": 7}


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons and casts never see it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def kelvin_to_celsius(c: str | Column) -> Column:
    return col_(c) - F.lit(273.15)


def metres_to_km(c: str | Column) -> Column:
    return col_(c) / F.lit(1000.0)


def pascal_to_hpa(c: str | Column) -> Column:
    return col_(c) / F.lit(100.0)


def bin_humidity(fraction: str | Column, scale: float = 1.0) -> Column:
    """Relative humidity as class 1-6; ``scale=100`` for feeds that deliver percent."""
    h = col_(fraction) if scale == 1.0 else col_(fraction) / F.lit(float(scale))
    expr = F.when(h.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(HUMIDITY_EDGES, start=1):
        expr = expr.when(h < F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(HUMIDITY_EDGES) + 1)).cast("int")


def cloud_oktas(fraction: str | Column) -> Column:
    """Cloud fraction 0-1 as eighths of sky 0-8 (edges compared exactly)."""
    f = col_(fraction)
    count = sum((F.when(f >= F.lit(e), 1).otherwise(0) for e in OKTA_EDGES), F.lit(0))
    return F.when(f.isNotNull(), count).cast("int")


def bin_pressure(hpa: str | Column) -> Column:
    """Smallest bin m in 1..8 with ``p < 970 + 11.25 m``; below 970 is 1, 1048.75 and up is 8."""
    p = col_(hpa)
    width = (PRESSURE_HIGH - PRESSURE_LOW) / PRESSURE_BINS
    expr = F.when(p.isNull(), F.lit(None).cast("int"))
    for m in range(1, PRESSURE_BINS):
        expr = expr.when(p < F.lit(PRESSURE_LOW + width * m), F.lit(m))
    return expr.otherwise(F.lit(PRESSURE_BINS)).cast("int")


def wind_label(angle: str | Column) -> Column:
    """Label of an angle in degrees by the exclusive upper edges above."""
    a = col_(angle)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for edge, label in WIND_LABEL_EDGES:
        expr = expr.when(a < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(WIND_LABEL_REST))


def wind_speed(u: str | Column, v: str | Column) -> Column:
    u, v = col_(u), col_(v)
    return F.sqrt(u * u + v * v)


def wind_angle(u: str | Column, v: str | Column) -> Column:
    """Mathematical angle of the vector (u, v) in degrees; 0 for (0, 0); NULL if either is NULL."""
    u, v = col_(u), col_(v)
    return F.when(u.isNotNull() & v.isNotNull(), F.degrees(F.atan2(v, u)))


def wind_from_components(u: str | Column, v: str | Column) -> Column:
    """Label of where the wind blows to, from grid components."""
    return wind_label(wind_angle(u, v))


def bearing_to_angle(bearing: str | Column) -> Column:
    """Compass bearing (degrees) to the grid's angle convention: ``pmod(450 - wd, 360) - 180``."""
    wd = col_(bearing)
    return F.pmod(F.lit(450.0) - wd, F.lit(360.0)) - F.lit(180.0)


def wind_from_bearing(bearing: str | Column) -> Column:
    """Point-feed bearing labelled as the grid labels its winds, so training and scoring agree."""
    return wind_label(bearing_to_angle(bearing))


def wind_ordinal(label: str | Column) -> Column:
    """Ordinal code of a wind label; any other value or NULL gives NULL."""
    mapping = F.create_map(*[x for k, v in WIND_ORDINAL.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, col_(label)).cast("long")
