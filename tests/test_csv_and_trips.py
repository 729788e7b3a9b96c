"""CSV records, trip exports and running results over groups that span several tasks.

All records and trips are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.functions.csv import csv_fields
from tessera.jobs import bike_moves as moves_job
from tessera.jobs import station_balance as balance_job
from tessera.jobs import trip_load
from tessera.operators import trip_exports as T
from tessera.operators.records import parse_csv_records
from tessera.operators.relational import running_within

LONG = 'long, "text"\n' * 20_000


@pytest.mark.parametrize("record,fields", [
    ("a,b", ["a", "b"]),
    ('"a, b","c\nd","e ""f"" g"', ["a, b", "c\nd", 'e "f" g']),
    ('a,,"",', ["a", None, "", None]),
    ('" a ",b\\,c', [" a ", "b\\", "c"]),
    ("", [None]),
    ('"' + LONG.replace('"', '""') + '",x', [LONG, "x"]),
    ('a,"b', None),  # an open quote
    ('a,"b"c', None),
    (None, None),
])
def test_fields_of_one_record(spark, record, fields):
    row = spark.createDataFrame([(record,)], "record string").select(csv_fields(F.col("record")))
    assert row.first()[0] == fields


def test_fields_equal_another_csv_reader(spark):
    draw = random.Random(5)
    pieces = ["a", " ", ",", '"', "\n", "é", "\\", "'"]
    rows = [["".join(draw.choices(pieces, k=draw.randrange(1, 6))) for _ in range(3)] for _ in range(300)]
    texts = []
    for row in rows:
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(row)
        texts.append((text.getvalue(),))
    read = parse_csv_records(spark.createDataFrame(texts, "record string"), ["x", "y", "z"])
    assert sorted(tuple(r) for r in read.collect()) == sorted(map(tuple, rows))


def test_short_records_go_whatever_is_read(spark):
    records = spark.createDataFrame([("1,2",), ("3",), ("",), ("4,5,6",), ('"",',)], "record string")
    table = parse_csv_records(records, ["x", "y"])
    assert table.count() == 2
    assert sorted(r["x"] for r in table.select("x").collect()) == ["", "1"]


@pytest.fixture
def small_slices(spark):
    """Keeps Spark from joining small partitions, so that groups are cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_results_of_groups_that_span_tasks(spark, small_slices):
    draw = random.Random(3)
    rows = [(draw.choice([None, 1, 1, 1, 1, 2]), i, draw.choice([None, *range(9)])) for i in range(3_000)]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    for combine, add in (("sum", sum), ("max", max)):
        got = {r["i"]: r["out"] for r in running_within(df, ["k"], [F.col("i").asc()], {"out": "v"},
                                                        combine).collect()}
        seen = defaultdict(list)
        for k, i, v in rows:
            seen[k] += [v] if v is not None else []
            assert got[i] == (add(seen[k]) if seen[k] else None)


TRIPS_CSV = '''Trip ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,End Terminal,Bike #,Subscriber Type,Zip Code
1,60,1/2/2015 8:00,"Pier, ""North""",10,1/2/2015 8:01,B,20,5,Customer,nil
2,60,1/2/2015 8:01,C,30,,,,5,Customer,
2,99,1/2/2015 8:01,C,30,1/2/2015 8:10,B,20,5,Customer,
3,60,13/2/2015 8:00,A,10,1/2/2015 8:01,B,20,5,Customer,1
4,60,1/2/2015 8:00,A,10,1/2/2015 7:01,B,20,5,Customer,1
5,x,1/2/2015 8:00,A,10,1/2/2015 9:01,B,20,5,Customer,1
6,1,1/2/2015 8:00,A,,1/2/2015 9:01,B,20,5,Customer,1
export resumed
'''
STATIONS_CSV = """station_id,name,lat,long,dockcount,landmark,installation
10,Pier,1.0,2.0,9,Old Town,1/1/2013
10,Pier,1.0,2.0,9,"New
Town",1/1/2013
"""


def test_trip_load_and_moves_jobs(spark, tmp_path):
    for name, text in (("trips", TRIPS_CSV), ("stations", STATIONS_CSV)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
    args = ["--trips", str(tmp_path / "trips"), "--stations", str(tmp_path / "stations"),
            "--output", str(tmp_path / "out"), "--overwrite"]
    for _ in range(2):  # loading the same files again changes nothing
        trip_load.main(args)
        trips = {r["trip_id"]: r for r in spark.read.parquet(str(tmp_path / "out" / "trips")).collect()}
        assert sorted(trips) == [1, 2]
        assert trips[1]["start_station"] == 'Pier, "North"' and trips[1]["start_town"] == "New\nTown"
        assert trips[2]["duration_sec"] == 99 and trips[2]["start_town"] is None
        bad = spark.read.parquet(str(tmp_path / "out" / "bad_records")).collect()
        assert sorted((r["record_no"], r["reason"]) for r in bad) == [
            (4, "unreadable start_date"), (5, "ends before start"), (6, "unreadable duration_sec"),
            (7, "missing start_terminal"), (8, "malformed")]
    moves_job.main(["--input", str(tmp_path / "out" / "trips"), "--output", str(tmp_path / "out")])
    moves = spark.read.parquet(str(tmp_path / "out" / "moves")).collect()
    # Trip 2 starts at terminal 30 in the minute in which trip 1 left the bike at terminal 20.
    assert [(r["trip_id"], r["from_terminal"], r["to_terminal"]) for r in moves] == [(2, 20, 30)]


def test_moves_of_a_busy_bike_equal_a_search_of_all_arrivals(spark, small_slices):
    draw, start = random.Random(8), datetime(2015, 1, 1)
    trips = []
    for i in range(2_000):
        begin = start + timedelta(minutes=draw.randrange(3_000))
        end = begin + timedelta(minutes=draw.randrange(9)) if draw.random() < 0.9 else None
        trips.append((i, draw.choice([1, 1, 1, 2]), begin, draw.randrange(3), end,
                      draw.choice([None, 0, 1, 2])))
    df = spark.createDataFrame(trips, "trip_id long, bike_id long, start_date timestamp_ntz, "
                                      "start_terminal long, end_date timestamp_ntz, end_terminal long")
    expected = set()
    for trip, bike, begin, terminal, _, _ in trips:
        left = max(((e, i, t) for i, b, _, _, e, t in trips if b == bike and e is not None
                    and t is not None and (e, i) < (begin, trip)), default=None)
        if left and left[2] != terminal:
            expected.add((trip, bike, left[2], left[0], terminal, begin))
    assert {tuple(r) for r in T.bike_moves(df).collect()} == expected


def test_station_balance_job(spark, tmp_path):
    at = datetime(2015, 1, 1, 8, 30)
    rows = [(1, at, 10, at + timedelta(hours=1), 20), (1, at, 10, at + timedelta(hours=1), 20),
            (2, at, 10, None, None), (3, at + timedelta(hours=2), 20, at + timedelta(hours=2), 20)]
    spark.createDataFrame(rows, "trip_id long, start_date timestamp_ntz, start_terminal long, "
                                "end_date timestamp_ntz, end_terminal long").write.parquet(str(tmp_path / "t"))
    balance_job.main(["--input", str(tmp_path / "t"), "--output", str(tmp_path / "out")])
    got = spark.read.parquet(str(tmp_path / "out" / "balance")).collect()
    assert sorted((r["terminal"], r["hour"].hour, r["departures"], r["arrivals"], r["stock_change"])
                  for r in got) == [(10, 8, 2, 0, -2), (20, 9, 0, 1, 1), (20, 10, 1, 1, 1)]
