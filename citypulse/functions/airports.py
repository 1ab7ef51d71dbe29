"""Airport code to taxi zone and back."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citypulse.constants import AIRPORT_ZONES


def airport_zone(code: Column) -> Column:
    """Taxi zone of an airport code, null for any other code."""
    expr = None
    for name, zone in AIRPORT_ZONES.items():
        expr = (F.when(code == name, F.lit(zone)) if expr is None
                else expr.when(code == name, F.lit(zone)))
    return expr.cast("int")


def airport_code(zone: Column) -> Column:
    """Airport code of an airport taxi zone, null for any other zone."""
    expr = None
    for name, z in AIRPORT_ZONES.items():
        expr = F.when(zone == z, F.lit(name)) if expr is None else expr.when(zone == z, F.lit(name))
    return expr
