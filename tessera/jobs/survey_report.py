"""Survey report: load the survey CSV and report size, repeats, ages, slices and joins.

    python -m tessera.jobs.survey_report --input SURVEY.csv --output OUT

The survey is read as headered CSV with every column a string, malformed rows
dropped, and written back as CSV with a header.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tessera.jobs.common import out, parser, session, write_mode
from tessera.operators import relational as R
from tessera.plans.survey import survey_report
from tessera.sources.files import read_csv
from tessera.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> int:
    args = parser(__doc__.splitlines()[0]).parse_args(argv)
    spark = session(args, "survey-report")
    raw = read_csv(spark, args.input, multi_line=True)
    survey = raw.toDF(*[c.strip().lower() for c in raw.columns]).persist()
    write_csv(survey, out(args, "copy"), header=True, mode=write_mode(args))
    order = [F.col(c).asc_nulls_first() for c in survey.columns]
    first5, first10 = R.first_n(survey, 5, order), R.first_n(survey, 10, order)
    R.union_all(first5, first10).orderBy(F.col("country").asc_nulls_first()).show(truncate=False)
    R.count_by(survey, ["treatment"], "country").show(truncate=False)
    R.duplicates(survey, [survey.columns[0], "country"]).show(truncate=False)
    left = R.first_n(survey, 50, order).select("age", F.col("country").alias("left_country"))
    right = R.first_n(survey, 80, order).select("age", F.col("country").alias("right_country"))
    left.join(right, "age", "inner").show(truncate=False)
    R.nth_row(survey, 13, order).show(truncate=False)
    report = survey_report(survey)
    report.show(truncate=False)
    write_csv(report, out(args, "report"), header=True, mode=write_mode(args))
    return 0


if __name__ == "__main__":
    sys.exit(main())
