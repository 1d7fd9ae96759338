"""Region labels of the dashboard, from fixed latitude and longitude limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-region rule: first match wins; anything else, a missing point included,
# is West.  North: lat > 1.356 and lon > 103.825.  South: lat < 1.27 and
# lon > 103.825.  East: lon > 103.9.
NORTH_MIN_LAT, NORTH_MIN_LON = 1.356, 103.825
SOUTH_MAX_LAT, SOUTH_MIN_LON = 1.27, 103.825
EAST_MIN_LON = 103.9
# Central box of the dashboard, bounds inclusive: lat 1.28 to 1.32, lon 103.83 to 103.86.
CENTRAL_LAT = (1.28, 1.32)
CENTRAL_LON = (103.83, 103.86)


def region(lat: Column, lon: Column) -> Column:
    """North, South, East or West by the four-region rule."""
    return (F.when((lat > NORTH_MIN_LAT) & (lon > NORTH_MIN_LON), F.lit("North"))
            .when((lat < SOUTH_MAX_LAT) & (lon > SOUTH_MIN_LON), F.lit("South"))
            .when(lon > EAST_MIN_LON, F.lit("East"))
            .otherwise(F.lit("West")))


def region_with_central(lat: Column, lon: Column) -> Column:
    """Dashboard variant: the Central box first, then the four-region rule."""
    central = lat.between(*CENTRAL_LAT) & lon.between(*CENTRAL_LON)
    return F.when(central, F.lit("Central")).otherwise(region(lat, lon))
