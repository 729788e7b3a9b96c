"""Reports over the bike share's raw CSV exports (``trip_csv``, ``station_csv``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import trip_exports as T
from tessera.plans.survey import csv_fields_sql
from tessera.sources.tables import read_table


def trip_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with their start towns, the last good record of each trip standing."""
    return T.load_trips(read_table(spark, tables_dir, "trip_csv"),
                        read_table(spark, tables_dir, "station_csv"))


def bike_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that were moved between being left at one terminal and taken from another."""
    return T.bike_moves(trip_load_job(spark, tables_dir))


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_DATE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"


def _number(i: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '[0-9]+') THEN TRY_CAST(f[{i}] AS BIGINT) END"


def _date(i: int) -> str:
    return (f"CASE WHEN regexp_full_match(f[{i}], '{_DATE}') "
            f"THEN try_strptime(f[{i}], '%-m/%-d/%Y %-H:%M') END")


_TRIPS = f"""parsed AS (
  SELECT file_name, record_no, {csv_fields_sql('record')} AS f FROM trip_csv WHERE record_no > 0),
typed AS (
  SELECT file_name, record_no, f, {_number(1)} AS trip_id, {_number(2)} AS duration_sec,
         {_date(3)} AS start_date, f[4] AS start_station, {_number(5)} AS start_terminal,
         {_date(6)} AS end_date, f[7] AS end_station, {_number(8)} AS end_terminal,
         {_number(9)} AS bike_id, f[10] AS subscriber_type, f[11] AS zip_code
  FROM parsed WHERE len(f) = 11),
good AS (
  SELECT * FROM typed
  WHERE trip_id IS NOT NULL AND start_date IS NOT NULL AND start_terminal IS NOT NULL
    AND bike_id IS NOT NULL AND (duration_sec IS NULL) = (f[2] IS NULL)
    AND (end_date IS NULL) = (f[6] IS NULL) AND (end_terminal IS NULL) = (f[8] IS NULL)
    AND (end_date IS NULL OR end_date >= start_date)),
stations_read AS (
  SELECT file_name, record_no, {_number(1)} AS station_id, f[6] AS town
  FROM (SELECT file_name, record_no, {csv_fields_sql('record')} AS f FROM station_csv
        WHERE record_no > 0) WHERE len(f) = 7),
towns AS (
  SELECT DISTINCT ON (station_id) station_id, town FROM stations_read WHERE station_id IS NOT NULL
  ORDER BY station_id, file_name DESC, record_no DESC),
last_trips AS (
  SELECT DISTINCT ON (trip_id) * FROM good ORDER BY trip_id, file_name DESC, record_no DESC),
loaded AS (
  SELECT trip_id, duration_sec, start_date, start_station, start_terminal, end_date, end_station,
         end_terminal, bike_id, subscriber_type, zip_code, town AS start_town
  FROM last_trips LEFT JOIN towns ON station_id = start_terminal)"""

TRIP_LOAD_JOB_SQL = f"WITH {_TRIPS} SELECT * FROM loaded"

BIKE_MOVES_JOB_SQL = f"""
WITH {_TRIPS},
before AS (
  SELECT t.trip_id, t.bike_id, t.start_terminal, t.start_date, a.end_terminal, a.end_date,
         row_number() OVER (PARTITION BY t.trip_id ORDER BY a.end_date DESC, a.trip_id DESC) AS nth
  FROM loaded t JOIN loaded a ON a.bike_id = t.bike_id AND a.end_terminal IS NOT NULL
   AND (a.end_date < t.start_date OR (a.end_date = t.start_date AND a.trip_id < t.trip_id)))
SELECT trip_id, bike_id, end_terminal AS from_terminal, end_date AS left_at,
       start_terminal AS to_terminal, start_date AS taken_at
FROM before WHERE nth = 1 AND end_terminal <> start_terminal"""
