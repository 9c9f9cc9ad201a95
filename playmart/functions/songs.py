"""Column expressions for song records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def artist_coordinates() -> Column:
    """Return a (latitude, longitude) struct, or null if either is missing or out of range."""
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.when(
        in_range, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def release_year() -> Column:
    """Return the release year, or null if it is unknown (usually encoded as 0 in the source)."""
    return F.when(F.col("year").between(1, 9999), F.col("year"))
