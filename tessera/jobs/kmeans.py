"""Two-means clustering of patient measurements from a headerless numeric CSV.

    python -m tessera.jobs.kmeans --input RECORDS.csv --output OUT

Columns: the 8 measurements then the outcome. Saves the model, reads the saved
centres back from storage as a table, and writes sizes, centres and cost.
"""

from __future__ import annotations

import sys

from tessera.jobs.common import out, parser, save_model, session, write_mode
from tessera.operators import ml as L
from tessera.sources.files import read_numeric_csv
from tessera.sources.sinks import write_csv

MEASUREMENTS = ("pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin",
                "bmi", "pedigree", "age")


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "kmeans")
    records = read_numeric_csv(spark, args.input, [*MEASUREMENTS, "outcome"]).persist()
    model = L.kmeans(2, 20).fit(L.assemble(records, MEASUREMENTS))
    save_model(model, out(args, "model"), args)
    centres_table = L.kmeans_centres_table(spark, out(args, "model"))
    centres_table.orderBy("cluster", "dim").show(20, truncate=False)
    write_csv(centres_table, out(args, "centres"), mode=write_mode(args))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    summary = L.clustering_summary(records, MEASUREMENTS, centres)
    write_csv(summary.selectExpr("cluster", "size", "cost", "array_join(centre, ' ') AS centre"),
              out(args, "clusters"), mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
