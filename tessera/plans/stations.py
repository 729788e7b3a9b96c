"""Bike-share reports over ``stations`` and ``trips``.

The station graph has one vertex per distinct station row (``name`` is the vertex id)
and one edge per trip (``start_station -> end_station``), parallel edges and self-loops
kept. Station names are compared exactly, so a trailing space or other case makes
another id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import plain_decimal_string
from tessera.operators import bikes as B
from tessera.operators import graph as G
from tessera.operators import relational as R
from tessera.sources.tables import read_table

STATION_COLUMNS = ("station_id", "name", "lat", "long", "dockcount", "landmark",
                   "installation")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def station_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) of the station graph."""
    return G.graph(_stations(spark, tables_dir), _trips(spark, tables_dir), "name",
                   "start_station", "end_station")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trips(spark, tables_dir).select(F.col("start_station").alias("src"),
                                            F.col("end_station").alias("dst"))


def graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table: distinct station rows with ``name`` renamed ``id``."""
    vertices, _ = station_graph(spark, tables_dir)
    return vertices.select("station_id", "id", "lat", "long", "dockcount", "landmark",
                           "installation")


def station_graph_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge counts of the station graph, total and distinct, in one row."""
    vertices, edges = station_graph(spark, tables_dir)
    v = vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    e = edges.agg(F.count(F.lit(1)).alias("n_edges"),
                  F.count_distinct(F.struct(*[F.col(c) for c in edges.columns]))
                  .alias("n_distinct_edges"))
    both = v.unionByName(e, allowMissingColumns=True)
    row = both.agg(F.max("n_vertices").alias("n_vertices"), F.max("n_edges").alias("n_edges"),
                   F.max("n_distinct_edges").alias("n_distinct_edges"))
    return row.select(
        F.coalesce("n_vertices", F.lit(0)).cast("bigint").alias("n_vertices"),
        F.coalesce("n_vertices", F.lit(0)).cast("bigint").alias("n_distinct_vertices"),
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce("n_distinct_edges", F.lit(0)).cast("bigint").alias("n_distinct_edges"),
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_trips"))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending at each station name (null ends excluded)."""
    return G.in_degrees(_edges(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips starting at each station name."""
    return G.out_degrees(_edges(spark, tables_dir))


def degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips starting or ending at each station name; a self-loop counts twice."""
    return G.degrees(_edges(spark, tables_dir))


def top_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five stations by incoming, outgoing and total trips."""
    return G.top_degrees(_edges(spark, tables_dir), 5)


def reciprocal_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station pairs with trips both ways and the number of round-trip motif matches."""
    vertices, _ = station_graph(spark, tables_dir)
    return G.reciprocal_pairs(vertices.select("id"), _edges(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent start-to-end station routes."""
    return G.top_routes(_edges(spark, tables_dir), 10)


def degree_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the highest ratio of arriving to departing trips."""
    return G.degree_ratios(_edges(spark, tables_dir), 10)


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with its start station's name, city and dock count (inner equi-join)."""
    stations = _stations(spark, tables_dir).select("station_id", "name", "landmark",
                                                   "dockcount")
    trips = _trips(spark, tables_dir).select("trip_id", "start_terminal", "start_station")
    joined = trips.join(stations, trips["start_terminal"] == stations["station_id"])
    return joined.select("trip_id", "start_terminal", "start_station", "name", "landmark",
                         "dockcount")


def project_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's dock count and its square."""
    square = (F.col("dockcount") * F.col("dockcount")).cast("bigint")
    return _stations(spark, tables_dir).select("station_id", "dockcount",
                                               square.alias("dockcount_sq"))


def project_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latitude and longitude joined by a space (null if either is)."""
    s = _stations(spark, tables_dir)
    return R.concat_columns(s, [plain_decimal_string(F.col("lat")),
                                plain_decimal_string(F.col("long"))], " ", "location"
                            ).select("station_id", "location")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct dock counts."""
    return R.distinct_values(_stations(spark, tables_dir), ["dockcount"])


def forest_preorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids as a forest (parent of s is s div 4 when that is a station), in preorder."""
    nodes = _stations(spark, tables_dir).select(F.col("station_id").alias("id")).distinct()
    return G.forest_preorder(nodes, F.expr("id div 4"))


def secondary_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip durations grouped by start terminal, with their sorted position in the group."""
    trips = _trips(spark, tables_dir).select("start_terminal", "duration_sec")
    ranked = R.positions_within_groups(trips, "start_terminal", "duration_sec", "pos")
    return ranked.select("start_terminal", "pos", "duration_sec")


def merge_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip duration with its 1-based place in ascending order."""
    trips = _trips(spark, tables_dir).select("duration_sec")
    return R.sorted_values(trips, "duration_sec", "pos").select("pos", "duration_sec")


def station_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes leaving and reaching each terminal per hour, with the change in stock so far."""
    return B.station_balance(_trips(spark, tables_dir))


def route_times_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, the median trip time and the time that nine in ten trips keep to."""
    return B.route_times(_trips(spark, tables_dir), {"median_sec": 50, "p90_sec": 90})


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_ROUTES = """routes AS (
  SELECT start_station AS src, end_station AS dst, count(*)::BIGINT AS n FROM trips
  WHERE end_station IS NOT NULL GROUP BY 1, 2)"""
_IN = ("SELECT end_station AS id, count(*)::BIGINT AS in_degree FROM trips "
       "WHERE end_station IS NOT NULL GROUP BY 1")
_OUT = ("SELECT start_station AS id, count(*)::BIGINT AS out_degree FROM trips "
        "WHERE start_station IS NOT NULL GROUP BY 1")
_DEGREE = """SELECT id, count(*)::BIGINT AS degree FROM (
  SELECT start_station AS id FROM trips UNION ALL SELECT end_station FROM trips)
WHERE id IS NOT NULL GROUP BY id"""

GRAPH_BUILD_SQL = """
SELECT DISTINCT station_id, name AS id, lat, long, dockcount, landmark, installation
FROM stations"""

STATION_GRAPH_REPORT_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM stations))::BIGINT AS n_vertices,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stations))::BIGINT AS n_distinct_vertices,
       (SELECT count(*) FROM trips)::BIGINT AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))::BIGINT AS n_distinct_edges,
       (SELECT count(*) FROM trips)::BIGINT AS n_trips"""

IN_DEGREE_SQL = _IN
OUT_DEGREE_SQL = _OUT
DEGREE_SQL = _DEGREE

TOP_DEGREE_SQL = f"""
WITH d AS (
  SELECT 'in' AS kind, id, in_degree AS degree FROM ({_IN})
  UNION ALL SELECT 'out', id, out_degree FROM ({_OUT})
  UNION ALL SELECT 'total', id, degree FROM ({_DEGREE}))
SELECT kind, rank::INT AS rank, id, degree FROM (
  SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY degree DESC, id) AS rank, id,
         degree FROM d)
WHERE rank <= 5"""

RECIPROCAL_EDGES_SQL = f"""
WITH {_ROUTES},
v AS (SELECT name AS id, count(*)::BIGINT AS nv FROM (SELECT DISTINCT * FROM stations)
      GROUP BY name)
SELECT r1.src AS a, r1.dst AS b, r1.n AS n_ab, r2.n AS n_ba,
       (r1.n * r2.n * va.nv * vb.nv)::BIGINT AS matches
FROM routes r1 JOIN routes r2 ON r1.src = r2.dst AND r1.dst = r2.src
JOIN v va ON va.id = r1.src JOIN v vb ON vb.id = r1.dst"""

TOP_ROUTES_SQL = f"""
WITH {_ROUTES}
SELECT rank::INT AS rank, src, dst, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, src, dst) AS rank, src, dst, n FROM routes)
WHERE rank <= 10"""

DEGREE_RATIO_SQL = f"""
WITH r AS (
  SELECT i.id, in_degree, out_degree, in_degree::DOUBLE / out_degree::DOUBLE AS ratio
  FROM ({_IN}) i JOIN ({_OUT}) o ON i.id = o.id)
SELECT rank::INT AS rank, id, in_degree, out_degree, ratio FROM (
  SELECT row_number() OVER (ORDER BY ratio DESC, id) AS rank, * FROM r)
WHERE rank <= 10"""

JOIN_INNER_SQL = """
SELECT t.trip_id, t.start_terminal, t.start_station, s.name, s.landmark, s.dockcount
FROM trips t JOIN stations s ON t.start_terminal = s.station_id"""

PROJECT_EXPR_SQL = """
SELECT station_id, dockcount, (dockcount * dockcount)::BIGINT AS dockcount_sq FROM stations"""

PROJECT_CONCAT_SQL = """
SELECT station_id, lat::VARCHAR || ' ' || long::VARCHAR AS location FROM stations"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT dockcount FROM stations"

FOREST_PREORDER_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT station_id AS id FROM stations),
linked AS (
  SELECT n.id, CASE WHEN p.id IS NOT NULL AND p.id <> n.id THEN p.id END AS parent
  FROM nodes n LEFT JOIN nodes p ON p.id = n.id // 4),
walk(id, root, depth, path) AS (
  SELECT id, id, 0, [id] FROM linked WHERE parent IS NULL
  UNION ALL
  SELECT l.id, w.root, w.depth + 1, list_append(w.path, l.id)
  FROM linked l JOIN walk w ON l.parent = w.id)
SELECT id, root, depth::INT AS depth, path, row_number() OVER (ORDER BY path)::BIGINT AS seq
FROM walk"""

SECONDARY_SORT_JOB_SQL = """
SELECT start_terminal,
       row_number() OVER (PARTITION BY start_terminal ORDER BY duration_sec)::BIGINT AS pos,
       duration_sec
FROM trips"""

MERGE_SORT_JOB_SQL = """
SELECT row_number() OVER (ORDER BY duration_sec)::BIGINT AS pos, duration_sec FROM trips"""

STATION_BALANCE_JOB_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
ends AS (
  SELECT start_terminal AS terminal, date_trunc('hour', start_date) AS hour, 1 AS d, 0 AS a FROM t
  UNION ALL
  SELECT end_terminal, date_trunc('hour', end_date), 0, 1 FROM t
  WHERE end_terminal IS NOT NULL AND end_date IS NOT NULL),
hours AS (
  SELECT terminal, hour, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals
  FROM ends GROUP BY terminal, hour)
SELECT terminal, hour::TIMESTAMP AS hour, departures, arrivals,
       (sum(arrivals - departures) OVER (PARTITION BY terminal ORDER BY hour))::BIGINT AS stock_change
FROM hours"""

ROUTE_TIMES_REPORT_SQL = """
SELECT start_terminal, end_terminal, count(*)::BIGINT AS n,
       quantile_disc(duration_sec, 0.5) AS median_sec, quantile_disc(duration_sec, 0.9) AS p90_sec
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE end_terminal IS NOT NULL
GROUP BY start_terminal, end_terminal"""
