"""Film-post reports over a folder of tables (``post_lines``, ``lexicon``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

Shuffle plan: the sentiment reports clean every raw line where it is read and
de-duplicate once on ``(file_name, cleaned)``; since cleaning is a function of the
line, that single shuffle gives the same distinct cleaned texts as de-duplicating raw
lines first. Hashtag reports only shuffle lines that contain ``#``, because cleaning
deletes characters and can never create a tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import posts as P
from tessera.operators.tag_summaries import daily_summaries, top_tags_by
from tessera.sources.tables import read_table

# Search parameters of the collector: the tag, language and earliest creation time.
SEARCH_TAG = "#mustwatch"
SEARCH_LANG = "en"
SEARCH_SINCE = "2019-03-01 00:00:00"

POST_COLUMNS = ("post_id", "file_name", "line", "lang", "created_at", "fetched_at")


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_lines")


def _film_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.only_suffix(_corpus(spark, tables_dir)).select("file_name", "line")


def _tagged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (file_name, line) of film posts that can carry a tag, cleaned."""
    lines = _film_lines(spark, tables_dir).where(F.col("line").contains("#"))
    return P.cleaned_posts(P.distinct_lines(lines))


def _labelled(spark: SparkSession, tables_dir: str, only_tagged: bool = False) -> DataFrame:
    lines = _film_lines(spark, tables_dir)
    if only_tagged:
        lines = lines.where(F.col("line").contains("#"))
    cleaned = P.with_cleaned(lines, "line", "cleaned").select("file_name", "cleaned")
    return P.label_posts(cleaned, read_table(spark, tables_dir, "lexicon"))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct collected line (any file) with its cleaned text."""
    lines = _corpus(spark, tables_dir).select("line").distinct()
    return P.with_cleaned(lines, "line", "cleaned").select("line", "cleaned")


def post_cleaning_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw lines per film file with genre, title, cleaned text and hashtags."""
    return P.cleaning_run(_corpus(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each plain hashtag over all films' distinct cleaned posts."""
    return P.hashtag_counts(_tagged_runs(spark, tables_dir)).select("tag", "n")


def hashtag_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent hashtags; rank 1 is the trending tag."""
    return P.top_tags(hashtag_counts(spark, tables_dir), 5)


def hashtag_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each month, added up from daily summaries."""
    daily = daily_summaries(_corpus(spark, tables_dir).select("file_name", "line", "created_at"))
    return top_tags_by(daily, F.trunc("day", "month"), "month", 10)


def genre_hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent hashtags within each genre."""
    runs = P.with_source(_tagged_runs(spark, tables_dir))
    counts = P.hashtag_counts(runs, ("genre",))
    return P.top_tags_per_group(counts, "genre", 5)


def hashtag_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate (1% relative deviation) of the number of distinct plain tags.

    The set of tags does not depend on de-duplication, so this needs no shuffle of
    posts at all: each task folds its tags into a sketch and the sketches merge.
    """
    lines = _film_lines(spark, tables_dir).where(F.col("line").contains("#"))
    tags = P.tag_occurrences(P.cleaned_posts(lines))
    return tags.agg(F.approx_count_distinct("tag", rsd=0.01).cast("double").alias("n_tags"))


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned posts per film with the tag-stripped text and lexicon label."""
    return _labelled(spark, tables_dir).select("file_name", "cleaned", "stripped", "label")


def film_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: positive, negative, neutral and total posts and a reception verdict."""
    return P.film_report(P.sentiment_counts(_labelled(spark, tables_dir)))


def film_reception_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and week: newly posted texts by label, their sums so far and the verdict so far."""
    lines = P.only_suffix(_corpus(spark, tables_dir)).select("file_name", "line", "created_at")
    cleaned = P.with_cleaned(lines, "line", "cleaned")
    return P.reception_timeline(cleaned, read_table(spark, tables_dir, "lexicon"))


def genre_popularity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: pooled, truncated positive percentage, flagging the best genre."""
    return P.genre_popularity(film_sentiment_report(spark, tables_dir))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: how many labelled posts carrying it have each label."""
    labelled = _labelled(spark, tables_dir, only_tagged=True)
    return P.tag_sentiment(labelled).select("tag", "positive", "negative", "neutral", "total")


def filter_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matching the collector's search: tag, language and earliest creation time."""
    return P.search_posts(_corpus(spark, tables_dir), SEARCH_TAG, SEARCH_LANG,
                          SEARCH_SINCE).select(*POST_COLUMNS)


def extract_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per web address in each collected line."""
    return P.extract_urls(_corpus(spark, tables_dir))


def film_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film file: raw lines, distinct raw lines and distinct cleaned lines.

    The funnel of the cleaning pipeline: how much de-duplication removes before and
    after cleaning. One chain of partial aggregations (per line, per cleaned text, per
    film) carries the counts along, so each shuffle is smaller than the last and each
    distinct line is cleaned once.
    """
    lines = _film_lines(spark, tables_dir)
    per_line = lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("copies"))
    per_cleaned = (P.with_cleaned(per_line, "line", "cleaned")
                   .groupBy("file_name", "cleaned")
                   .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("lines")))
    return per_cleaned.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("raw_lines"),
        F.sum("lines").cast("bigint").alias("distinct_lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_cleaned"))


def invalid_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected rows whose line is not a written-out bytes literal."""
    corpus = _corpus(spark, tables_dir)
    return corpus.where(~T.is_post_literal("line")).select(*POST_COLUMNS)


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_WS = r"[ \t\n\x0B\f\r]"


def _duckdb_clean(expr: str) -> str:
    """The cleaning rules as nested DuckDB calls (RE2 syntax, explicit whitespace class)."""

    def rx(e: str, pattern: str) -> str:
        return f"regexp_replace({e}, '{pattern.replace(chr(39), chr(39) * 2)}', '', 'g')"

    def lit(e: str, text: str) -> str:
        return f"replace({e}, '{text.replace(chr(39), chr(39) * 2)}', '')"

    e = expr
    for kind, pattern, _needle in T.CLEANING_STEPS:
        if kind == "regex":
            e = rx(e, pattern.replace(r"\s", _WS))
        else:
            e = lit(e, pattern)
    return f"lower({e})"


_FILM_LINES = "SELECT file_name, line FROM post_lines WHERE ends_with(file_name, '.txt')"
_TITLE = r"regexp_replace(regexp_extract(file_name, '^[^_]*_(.*)$', 1), '\.txt$', '')"
_RUNS = f"""runs AS (
  SELECT file_name, line, {_duckdb_clean('line')} AS cleaned
  FROM (SELECT DISTINCT file_name, line FROM ({_FILM_LINES})))"""
_TAGS = f"""{_RUNS},
tags AS (
  SELECT file_name, line, unnest(regexp_extract_all(cleaned, '#[A-Za-z0-9_]+')) AS tag FROM runs),
plain AS (SELECT file_name, line, tag FROM tags WHERE regexp_full_match(tag, '#[A-Za-z0-9]+'))"""
_LABELS = f"""cleaned AS (
  SELECT DISTINCT file_name, {_duckdb_clean('line')} AS cleaned FROM ({_FILM_LINES})),
stripped AS (
  SELECT file_name, cleaned, regexp_replace(cleaned, '#[A-Za-z0-9]+', '', 'g') AS stripped
  FROM cleaned),
labels AS (
  SELECT file_name, cleaned, stripped,
    CASE WHEN EXISTS (SELECT 1 FROM lexicon l WHERE l.polarity = 'positive'
                      AND contains(s.stripped, l.term)) THEN 'positive'
         WHEN EXISTS (SELECT 1 FROM lexicon l WHERE l.polarity = 'negative'
                      AND contains(s.stripped, l.term)) THEN 'negative'
         ELSE 'neutral' END AS label
  FROM stripped s)"""
_COUNTS = f"""{_LABELS},
counts AS (
  SELECT file_name,
    count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
    count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
    count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
    count(*)::BIGINT AS total
  FROM labels GROUP BY file_name)"""
_VALID_LITERAL = ("(length(line) >= 3 AND ((starts_with(line, 'b''') AND ends_with(line, ''''))"
                  " OR (starts_with(line, 'b\"') AND ends_with(line, '\"'))))")

CLEAN_POSTS_SQL = f"""
SELECT line, {_duckdb_clean('line')} AS cleaned FROM (SELECT DISTINCT line FROM post_lines)"""

POST_CLEANING_RUN_SQL = f"""
WITH {_RUNS}
SELECT file_name, split_part(file_name, '_', 1) AS genre, {_TITLE} AS title, line, cleaned,
       regexp_extract_all(cleaned, '#[A-Za-z0-9_]+') AS tags
FROM runs"""

HASHTAG_COUNTS_SQL = f"""
WITH {_TAGS}
SELECT tag, count(*)::BIGINT AS n FROM plain GROUP BY tag"""

HASHTAG_TREND_REPORT_SQL = f"""
WITH {_TAGS},
counts AS (SELECT tag, count(*)::BIGINT AS n FROM plain GROUP BY tag)
SELECT rank::INT AS rank, tag, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, tag) AS rank, tag, n FROM counts)
WHERE rank <= 5"""

# Exact counts; the summaries give the same as long as no day has more than 1,000 tags.
HASHTAG_SPAN_JOB_SQL = f"""
WITH {_TAGS},
first_seen AS (SELECT file_name, line, min(created_at) AS first_at FROM post_lines GROUP BY 1, 2),
counts AS (SELECT date_trunc('month', first_at)::DATE AS month, tag, count(*)::BIGINT AS n
           FROM plain JOIN first_seen USING (file_name, line) GROUP BY 1, 2)
SELECT month, rank::INT AS rank, tag, n FROM (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY n DESC, tag) AS rank, tag, n FROM counts)
WHERE rank <= 10"""

GENRE_HASHTAG_TRENDS_SQL = f"""
WITH {_TAGS},
counts AS (SELECT split_part(file_name, '_', 1) AS genre, tag, count(*)::BIGINT AS n
           FROM plain GROUP BY 1, 2)
SELECT genre, rank::INT AS rank, tag, n FROM (
  SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n DESC, tag) AS rank, tag, n
  FROM counts)
WHERE rank <= 5"""

SENTIMENT_LABEL_SQL = f"""
WITH {_LABELS}
SELECT file_name, cleaned, stripped, label FROM labels"""

_VERDICT = """CASE
    WHEN (neutral > positive OR neutral > negative) AND positive >= neutral // 2
      THEN 'well_received'
    WHEN neutral > positive OR neutral > negative THEN 'weak_opinion'
    WHEN positive > negative THEN 'well_received'
    WHEN negative > positive THEN 'poorly_received'
    ELSE 'undecided' END"""

FILM_SENTIMENT_REPORT_SQL = f"""
WITH {_COUNTS}
SELECT file_name, split_part(file_name, '_', 1) AS genre, {_TITLE} AS title,
       positive, negative, neutral, total, {_VERDICT} AS verdict
FROM counts"""

FILM_RECEPTION_TIMELINE_SQL = f"""
WITH {_LABELS},
first_seen AS (
  SELECT file_name, {_duckdb_clean('line')} AS cleaned, min(created_at) AS first_at
  FROM post_lines GROUP BY 1, 2),
weekly AS (
  SELECT file_name, date_trunc('week', first_at)::DATE AS week,
    count(*) FILTER (WHERE label = 'positive')::BIGINT AS new_positive,
    count(*) FILTER (WHERE label = 'negative')::BIGINT AS new_negative,
    count(*) FILTER (WHERE label = 'neutral')::BIGINT AS new_neutral
  FROM labels JOIN first_seen USING (file_name, cleaned) GROUP BY 1, 2),
sums AS (
  SELECT *, sum(new_positive) OVER w::BIGINT AS positive, sum(new_negative) OVER w::BIGINT AS negative,
         sum(new_neutral) OVER w::BIGINT AS neutral
  FROM weekly WINDOW w AS (PARTITION BY file_name ORDER BY week)),
judged AS (SELECT *, {_VERDICT} AS verdict FROM sums)
SELECT file_name, week, j.new_positive AS positive, j.new_negative AS negative,
       j.new_neutral AS neutral, j.positive AS positive_so_far, j.negative AS negative_so_far,
       j.neutral AS neutral_so_far, verdict
FROM judged j"""

GENRE_POPULARITY_REPORT_SQL = f"""
WITH {_COUNTS},
pooled AS (
  SELECT split_part(file_name, '_', 1) AS genre, sum(positive)::BIGINT AS positive,
         sum(total)::BIGINT AS total
  FROM counts GROUP BY 1),
scored AS (SELECT genre, positive, total, ((positive * 100) // total)::BIGINT AS pct FROM pooled)
SELECT genre, positive, total, pct,
  row_number() OVER (ORDER BY pct DESC,
    CASE genre WHEN 'KidsMovie' THEN 0 WHEN 'ActionMovie' THEN 1 WHEN 'ComedyMovie' THEN 2
               WHEN 'SciFiMovie' THEN 3 ELSE 4 END, genre) = 1 AS is_top
FROM scored"""

HASHTAG_SENTIMENT_SQL = f"""
WITH {_LABELS},
tagged AS (
  SELECT label, unnest(list_distinct(regexp_extract_all(cleaned, '#[A-Za-z0-9_]+'))) AS tag
  FROM labels)
SELECT tag,
  count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
  count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
  count(*)::BIGINT AS total
FROM tagged WHERE regexp_full_match(tag, '#[A-Za-z0-9]+') GROUP BY tag"""

FILTER_POSTS_SQL = f"""
SELECT post_id, file_name, line, lang, created_at, fetched_at FROM post_lines
WHERE lang = '{SEARCH_LANG}' AND created_at >= TIMESTAMP '{SEARCH_SINCE}'
  AND len(list_filter(regexp_extract_all(line, '#[A-Za-z0-9_]+'),
                      lambda t: lower(t) = '{SEARCH_TAG}')) > 0"""

EXTRACT_URLS_SQL = r"""
WITH u AS (
  SELECT post_id, file_name,
         regexp_extract_all(line, '(https?://|www\.)[^ \t\n\x0B\f\r''"]+') AS urls
  FROM post_lines),
i AS (SELECT post_id, file_name, urls, unnest(generate_series(1, len(urls))) AS k FROM u)
SELECT post_id, file_name, (k - 1)::INT AS pos, urls[k] AS url FROM i"""

INVALID_POST_LINES_SQL = f"""
SELECT post_id, file_name, line, lang, created_at, fetched_at FROM post_lines
WHERE NOT {_VALID_LITERAL}"""

FILM_LINE_COUNTS_SQL = f"""
WITH lines AS ({_FILM_LINES})
SELECT file_name, count(*)::BIGINT AS raw_lines,
       count(DISTINCT line)::BIGINT AS distinct_lines,
       count(DISTINCT {_duckdb_clean('line')})::BIGINT AS distinct_cleaned
FROM lines GROUP BY file_name"""

# Streams, after the whole table has arrived, equal these batch results.
STREAM_FILM_SENTIMENT_COUNTS_SQL = f"""
WITH {_COUNTS}
SELECT file_name, positive, negative, neutral, total FROM counts"""

POST_INGEST_STREAM_SQL = f"""
SELECT DISTINCT post_id, file_name, line, lang, created_at, fetched_at FROM post_lines
WHERE {_VALID_LITERAL}"""
