"""Loading bike-trip exports: typed trips from CSV records, with corrections and bad records.

Records come as ``(file_name, record_no, record)``; number 0 is a file's header. Exports repeat
trips, so for each key the last record counts, by file name and then record number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.csv import csv_fields
from tessera.operators.relational import running_within

TRIP_COLUMNS = ("trip_id", "duration_sec", "start_date", "start_station", "start_terminal",
                "end_date", "end_station", "end_terminal", "bike_id", "subscriber_type", "zip_code")
STATION_COLUMNS = ("station_id", "name", "lat", "long", "dockcount", "landmark", "installation")
NUMBERS = ("trip_id", "duration_sec", "start_terminal", "end_terminal", "bike_id")
DATES = ("start_date", "end_date")
REQUIRED = ("trip_id", "start_date", "start_terminal", "bike_id")
# Month, day, year, hour and minute, as in 1/31/2015 8:05.
EXPORT_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def whole_number(text: Column) -> Column:
    """ASCII digits as a 64-bit integer; null for any other text and for larger numbers."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def export_date(text: Column) -> Column:
    """A date like ``1/31/2015 8:05``; null for any other text and for impossible dates."""
    month, day, year, hour, minute = [
        F.regexp_extract(text, EXPORT_DATE, i).cast("int") for i in range(1, 6)]
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(text.rlike(EXPORT_DATE), made)


def _fields(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each record but the headers with its fields by name, and whether it is well formed."""
    # A generated column is computed once for all columns taken from it.
    parsed = records.where(F.col("record_no") > 0).select(
        "file_name", "record_no", "record",
        F.explode_outer(F.array(csv_fields(F.col("record")))).alias("fields"))
    return parsed.select(
        "file_name", "record_no", "record",
        F.coalesce(F.size("fields") == len(columns), F.lit(False)).alias("well_formed"),
        *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def read_trip_records(records: DataFrame) -> DataFrame:
    """Every record with its typed trip columns and ``reason``, which is null for a good one.

    Reasons are ``malformed``, ``unreadable COLUMN``, ``missing COLUMN`` and ``ends before start``;
    the first that holds is given.
    """
    texts = _fields(records, TRIP_COLUMNS)
    read = {c: whole_number(F.col(c)) for c in NUMBERS} | {c: export_date(F.col(c)) for c in DATES}
    typed = texts.select("file_name", "record_no", "record", "well_formed",
                         F.struct(*TRIP_COLUMNS).alias("text"),
                         *[read.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS])
    reasons = [F.when(~F.col("well_formed"), F.lit("malformed"))]
    reasons += [F.when(F.col(f"text.{c}").isNotNull() & F.col(c).isNull(), F.lit(f"unreadable {c}"))
                for c in (*NUMBERS, *DATES)]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED]
    reasons += [F.when(F.col("end_date") < F.col("start_date"), F.lit("ends before start"))]
    return typed.select("file_name", "record_no", "record", *TRIP_COLUMNS,
                        F.coalesce(*reasons).alias("reason"))


def _last_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    last = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct("file_name", "record_no"))
                                 .alias("last"))
    return last.select(key, "last.*")


def load_trips(records: DataFrame, stations: DataFrame) -> DataFrame:
    """One typed row per trip id with ``start_town``, the town of the start station.

    ``stations`` holds station records; a station's last well-formed record names its town. The
    town is null where no station has the trip's start terminal.
    """
    good = read_trip_records(records).where(F.col("reason").isNull())
    trips = _last_per_key(good, "trip_id", [c for c in TRIP_COLUMNS if c != "trip_id"])
    known = _fields(stations, STATION_COLUMNS).where("well_formed").withColumn(
        "start_terminal", whole_number(F.col("station_id"))).where(F.col("start_terminal").isNotNull())
    towns = _last_per_key(known.withColumnRenamed("landmark", "start_town"), "start_terminal",
                          ["start_town"])
    return trips.join(towns, "start_terminal", "left").select(*TRIP_COLUMNS, "start_town")


def bad_trip_records(records: DataFrame) -> DataFrame:
    """Records that give no trip: file name, record number, text and reason."""
    return (read_trip_records(records).where(F.col("reason").isNotNull())
            .select("file_name", "record_no", "reason", "record"))


def bike_moves(trips: DataFrame) -> DataFrame:
    """Bikes that were left at one terminal and next taken from another.

    A bike stands where its latest arrival before the trip left it; within one minute, trips
    follow each other by id. Departures and arrivals of a bike form one order, in which the
    latest arrival so far is a running maximum, so a busy bike may span several tasks.
    """
    at_start = F.struct(F.col("start_date").alias("at"), "trip_id", F.lit(0).alias("step"),
                        F.lit(None).cast("bigint").alias("left_at_terminal"),
                        F.col("start_terminal").alias("taken_from"))
    at_end = F.struct(F.col("end_date").alias("at"), "trip_id", F.lit(1).alias("step"),
                      F.col("end_terminal").alias("left_at_terminal"),
                      F.lit(None).cast("bigint").alias("taken_from"))
    returned = F.col("end_date").isNotNull() & F.col("end_terminal").isNotNull()
    steps = trips.select("bike_id", F.inline(
        F.when(returned, F.array(at_start, at_end)).otherwise(F.array(at_start))))
    arrival = F.when(F.col("step") == 1, F.struct(
        F.col("at").alias("left_at"), "trip_id", F.col("left_at_terminal").alias("from_terminal")))
    placed = running_within(steps.withColumn("arrival", arrival), ["bike_id"],
                            [F.col("at").asc(), F.col("trip_id").asc(), F.col("step").asc()],
                            {"latest": "arrival"}, "max")
    moved = placed.where((F.col("step") == 0) & (F.col("latest.from_terminal") != F.col("taken_from")))
    return moved.select("trip_id", "bike_id", "latest.from_terminal", "latest.left_at",
                        F.col("taken_from").alias("to_terminal"), F.col("at").alias("taken_at"))
