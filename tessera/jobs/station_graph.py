"""Bike-share station graph: vertices from stations, edges from trips, and graph reports.

    python -m tessera.jobs.station_graph --stations STATIONS.csv --trips TRIPS.csv --output OUT

Both inputs are headered CSV read with every column a string, malformed rows
dropped. Shows dock counts and locations, writes vertices and edges as CSV, and
reports counts, top degrees, round-trip motifs, top routes and degree ratios.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators import graph as G
from tessera.operators import relational as R
from tessera.sources.files import read_csv
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0], ("stations", "trips")).parse_args(argv)
    spark = session(args, "station-graph")
    stations = read_csv(spark, args.stations)
    trips = read_csv(spark, args.trips)
    R.distinct_values(stations, ["dockcount"]).show(truncate=False)
    R.concat_columns(stations, ["lat", "long"], " ", "location").select(
        "name", "location").show(truncate=False)
    vertices, edges = G.graph(stations, trips, "name", "start_station", "end_station")
    vertices, edges = vertices.persist(), edges.persist()
    write_csv(vertices, out(args, "vertices"), mode=write_mode(args))
    write_csv(edges, out(args, "edges"), mode=write_mode(args))
    counts = R.combine_single_rows(
        vertices.agg(F.count(F.lit(1)).alias("n_vertices")),
        edges.agg(F.count(F.lit(1)).alias("n_edges"),
                  F.count_distinct(F.struct(*edges.columns)).alias("n_distinct_edges")))
    counts.show(truncate=False)
    pairs = edges.select("src", "dst")
    reports = {
        "top_degree": G.top_degrees(pairs, 5),
        "reciprocal": G.reciprocal_pairs(vertices.select("id"), pairs),
        "top_routes": G.top_routes(pairs, 10),
        "degree_ratio": G.degree_ratios(pairs, 10),
    }
    for name, df in reports.items():
        write_csv(df, out(args, name), mode=write_mode(args))
    reports["top_degree"].orderBy("kind", "rank").show(truncate=False)
    reports["top_routes"].orderBy("rank").show(truncate=False)
    reports["degree_ratio"].orderBy("rank").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
