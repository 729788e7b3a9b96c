"""Workplace mental-health survey reports over ``survey_responses``.

Every field is a string as read from CSV; numbers are only parsed where a report
needs them, and comparisons elsewhere are on the raw strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.operators.records import parse_csv_records
from tessera.sources.tables import read_table

SURVEY_COLUMNS = ("submitted_at", "age", "gender", "country", "state", "self_employed",
                  "family_history", "treatment", "work_interfere", "no_employees",
                  "remote_work", "tech_company", "benefits", "care_options", "comments")


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses").select(*SURVEY_COLUMNS)


def table_order() -> list:
    """All 15 columns in table order, ascending, nulls first."""
    return [F.col(c).asc_nulls_first() for c in SURVEY_COLUMNS]


def survey_report(survey: DataFrame) -> DataFrame:
    """Rows, repeated answer sets (all columns but comments), max age as text, mean age."""
    answers = [c for c in survey.columns if c != "comments"]
    dup_groups = R.duplicates(survey, answers).agg(
        F.count(F.lit(1)).alias("n_duplicate_groups"))
    overall = survey.agg(F.count(F.lit(1)).alias("n_rows"), F.max("age").alias("max_age"),
                         F.avg(R.decimal_or_null(F.col("age"))).alias("avg_age"))
    both = overall.unionByName(dup_groups, allowMissingColumns=True)
    return both.agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.max("n_duplicate_groups"), F.lit(0)).cast("bigint")
        .alias("n_duplicate_groups"),
        F.max("max_age").alias("max_age"),
        F.max("avg_age").cast("double").alias("avg_age"))


def survey_sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey size, repeated answer sets, and the maximum and mean age."""
    return survey_report(_survey(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(submitted_at, country) pairs found in more than one row."""
    return R.duplicates(_survey(spark, tables_dir), ["submitted_at", "country"]).select(
        "submitted_at", "country", "n")


def count_nonnull_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows naming a country, per treatment answer."""
    return R.count_by(_survey(spark, tables_dir), ["treatment"], "country").select(
        "treatment", "n")


def nth_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13th row in table-column order."""
    return R.nth_row(_survey(spark, tables_dir), 13, table_order())


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 5 and the first 10 rows together (bag union), sorted by country."""
    survey = _survey(spark, tables_dir)
    first5 = R.first_n(survey, 5, table_order())
    first10 = R.first_n(survey, 10, table_order())
    return R.union_all(first5, first10).orderBy(F.col("country").asc_nulls_first())


def sort_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey row with its place in the order of country, then submission time."""
    order = [F.col(c).asc_nulls_first() for c in ("country", "submitted_at", *SURVEY_COLUMNS)]
    placed = R.with_global_position(_survey(spark, tables_dir), order, "pos")
    return placed.select("pos", *SURVEY_COLUMNS).orderBy("pos")


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey as read from raw CSV records, every column a string."""
    records = read_table(spark, tables_dir, "survey_csv").where(F.col("record_no") > 0)
    return parse_csv_records(records, SURVEY_COLUMNS)


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in SURVEY_COLUMNS)
_ANSWERS = ", ".join(c for c in SURVEY_COLUMNS if c != "comments")
_ALL = ", ".join(SURVEY_COLUMNS)

SURVEY_SQL_REPORT_SQL = rf"""
SELECT (SELECT count(*) FROM survey_responses)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT 1 FROM survey_responses GROUP BY {_ANSWERS}
                              HAVING count(*) > 1))::BIGINT AS n_duplicate_groups,
       (SELECT max(age) FROM survey_responses) AS max_age,
       (SELECT avg(CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                        THEN trim(age)::DOUBLE END) FROM survey_responses) AS avg_age"""

DUPLICATE_GROUPS_SQL = """
SELECT submitted_at, country, count(*)::BIGINT AS n FROM survey_responses
GROUP BY submitted_at, country HAVING count(*) > 1"""

COUNT_NONNULL_BY_SQL = """
SELECT treatment, count(country)::BIGINT AS n FROM survey_responses GROUP BY treatment"""

NTH_ROW_SQL = f"SELECT {_ALL} FROM survey_responses ORDER BY {_ORDER} LIMIT 1 OFFSET 12"

SORT_GLOBAL_SQL = f"""
SELECT row_number() OVER (ORDER BY country ASC NULLS FIRST, submitted_at ASC NULLS FIRST, {_ORDER})
         AS pos, {_ALL}
FROM survey_responses ORDER BY pos"""

UNION_ALL_SQL = f"""
SELECT * FROM (
  (SELECT {_ALL} FROM survey_responses ORDER BY {_ORDER} LIMIT 5)
  UNION ALL
  (SELECT {_ALL} FROM survey_responses ORDER BY {_ORDER} LIMIT 10))
ORDER BY country ASC NULLS FIRST"""


def csv_fields_sql(record: str) -> str:
    """A DuckDB expression for the fields of a CSV record, quoted values unquoted."""
    fields = f"""regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^",]*)', 1)"""
    return f"""list_transform({fields}, lambda v: CASE
      WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') WHEN v <> '' THEN v END)"""


SCAN_CSV_SQL = f"""
SELECT {", ".join(f"f[{i}] AS {c}" for i, c in enumerate(SURVEY_COLUMNS, 1))}
FROM (SELECT {csv_fields_sql('record')} AS f FROM survey_csv WHERE record_no > 0)
WHERE len(f) = {len(SURVEY_COLUMNS)}"""
