"""Word reports over ``log_lines`` (text lines with their file and line number).

Tokens are the non-empty pieces of a line split at every single space; tabs and other
characters stay inside tokens and case is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.operators import text as X
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its file, line number and position."""
    return X.tokenize(_lines(spark, tables_dir), "line", ["file_name", "line_no"]).select(
        "file_name", "line_no", "pos", "word")


def word_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts with long-word and numeric flags."""
    return X.word_statistics(X.tokenize(_lines(spark, tables_dir), "line"))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each file."""
    tokens = X.tokenize(_lines(spark, tables_dir), "line", ["file_name"])
    return X.inverted_index(tokens, "file_name").select("word", "file_name", "n")


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's files in order, one entry per occurrence, in parts of 1,000 entries."""
    tokens = X.tokenize(_lines(spark, tables_dir), "line", ["file_name"])
    placed = R.positions_within_groups(tokens, "word", "file_name", "pos")
    part = F.floor((F.col("pos") - 1) / 1000).cast("bigint")
    return (placed.groupBy("word", part.alias("part"))
            .agg(F.array_sort(F.collect_list("file_name")).alias("files")))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and distinct token counts over all lines, in one row."""
    tokens = X.tokenize(_lines(spark, tables_dir), "line")
    return tokens.agg(F.count(F.lit(1)).alias("n_tokens"),
                      F.count_distinct("word").alias("n_distinct"))


def first_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten tokens in file, line and position order."""
    tokens = tokenize(spark, tables_dir)
    order = [F.col("file_name").asc(), F.col("line_no").asc(), F.col("pos").asc()]
    return R.top_k(tokens, 10, order).select("rank", "file_name", "line_no", "pos", "word")


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_TOKENS = """tokens AS (
  SELECT file_name, line_no, (k - 1)::INT AS pos, t[k] AS word FROM (
    SELECT file_name, line_no, t, unnest(generate_series(1, len(t))) AS k FROM (
      SELECT file_name, line_no,
             list_filter(string_split(line, ' '), lambda x: x <> '') AS t
      FROM log_lines)))"""

TOKENIZE_SQL = f"WITH {_TOKENS} SELECT file_name, line_no, pos, word FROM tokens"

WORD_STATISTICS_JOB_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*)::BIGINT AS n,
       regexp_full_match(word, '[A-Za-z]+') AND length(word) > 4 AS is_long,
       regexp_full_match(word, '[0-9]+') AS is_numeric
FROM tokens GROUP BY word"""

INVERTED_INDEX_SQL = f"""
WITH {_TOKENS}
SELECT word, file_name, count(*)::BIGINT AS n FROM tokens GROUP BY word, file_name"""

POSTING_LISTS_SQL = f"""
WITH {_TOKENS}, placed AS (
  SELECT word, file_name, row_number() OVER (PARTITION BY word ORDER BY file_name) AS pos FROM tokens)
SELECT word, ((pos - 1) // 1000)::BIGINT AS part, list(file_name ORDER BY pos) AS files
FROM placed GROUP BY ALL"""

WORD_TOTALS_SQL = f"""
WITH {_TOKENS}
SELECT count(*)::BIGINT AS n_tokens, count(DISTINCT word)::BIGINT AS n_distinct FROM tokens"""

FIRST_N_SQL = f"""
WITH {_TOKENS}
SELECT row_number() OVER (ORDER BY file_name, line_no, pos)::INT AS rank,
       file_name, line_no, pos, word
FROM tokens ORDER BY file_name, line_no, pos LIMIT 10"""

# Per-file batches: the streamed results equal these statements over the whole table.
STREAM_FILE_WORD_COUNT_JOB_SQL = f"""
WITH {_TOKENS}
SELECT file_name, word, count(*)::BIGINT AS n FROM tokens GROUP BY file_name, word"""

STREAM_WORDS_BY_LENGTH_JOB_SQL = f"""
WITH {_TOKENS}
SELECT file_name, length(lower(word))::INT AS length,
       string_agg(lower(word), ' , ' ORDER BY lower(word)) AS words
FROM tokens GROUP BY file_name, length(lower(word))"""
