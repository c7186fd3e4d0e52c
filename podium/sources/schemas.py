"""Declared schemas of the raw race feed.

Column names are spelled as the source spells them. Types follow the feed:
ids are 64-bit, counts and places 32-bit, and columns exported from a CSV
dump arrive as text carrying the token ``\\N`` for a missing value.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RESULTS = _schema(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", StringType()),
    ("grid", IntegerType()),
    ("position", StringType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", DoubleType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", StringType()),
    ("fastestLap", StringType()),
    ("rank", StringType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", StringType()),
    ("statusId", LongType()),
    ("loaded_at", TimestampType()),
)

RACES = _schema(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", StringType()),
    ("time", StringType()),
    ("seriesId", LongType()),
)

DRIVERS = _schema(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", StringType()),
    ("code", StringType()),
    ("forename", StringType()),
    ("surname", StringType()),
    ("dob", StringType()),
    ("nationality", StringType()),
)

CONSTRUCTORS = _schema(
    ("constructorId", LongType()),
    ("constructorRef", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
)

PIT_STOPS = _schema(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", IntegerType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", LongType()),
)

DRIVER_STANDINGS = _schema(
    ("driverStandingsId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("points", DoubleType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("wins", IntegerType()),
)

CONSTRUCTOR_STANDINGS = _schema(
    ("constructorStandingsId", LongType()),
    ("raceId", LongType()),
    ("constructorId", LongType()),
    ("points", DoubleType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("wins", IntegerType()),
)

CONSTRUCTOR_RESULTS = _schema(
    ("constructorResultsId", LongType()),
    ("raceId", LongType()),
    ("constructorId", LongType()),
    ("points", DoubleType()),
    ("status", StringType()),
)

FINISH_STATUS = _schema(
    ("statusId", LongType()),
    ("status", StringType()),
)

RAW_TABLES = {
    "results": RESULTS,
    "races": RACES,
    "drivers": DRIVERS,
    "constructors": CONSTRUCTORS,
    "pit_stops": PIT_STOPS,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
    "constructor_results": CONSTRUCTOR_RESULTS,
    "finish_status": FINISH_STATUS,
}
