"""Film-post operators: source names, de-duplication, cleaning, hashtags, sentiment.

The corpus is one DataFrame ``(file_name, line, ...)`` holding every film's posts, so
each film is a grouping key rather than a separate job. The pipeline is:

    read -> film/genre from file name -> distinct raw lines per film -> clean
         -> hashtags -> counts and trends
         -> distinct cleaned texts per film -> strip tags -> lexicon label
         -> per-film counts -> verdict -> pooled genre percentages -> best genre
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE, label_by_lexicon

# Tie order for the best-received genre: these four first, in this order, then any
# other genre by name.
GENRE_PRIORITY = ("KidsMovie", "ActionMovie", "ComedyMovie", "SciFiMovie")


def only_suffix(df: DataFrame, suffix: str = ".txt", col: str = "file_name") -> DataFrame:
    """Keep rows whose source file name ends with ``suffix`` (case-sensitive)."""
    return df.where(F.col(col).endswith(suffix))


def with_source(df: DataFrame, col: str = "file_name", suffix: str = ".txt") -> DataFrame:
    """Add ``genre`` (name up to its first ``_``) and ``title`` (the rest, suffix removed)."""
    name = F.col(col)
    rest = F.regexp_extract(name, r"^[^_]*_(.*)$", 1)
    title = F.regexp_replace(rest, _escape_regex(suffix) + r"\z", "")
    return df.withColumn("genre", F.substring_index(name, "_", 1)).withColumn("title", title)


def _escape_regex(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)


def distinct_lines(df: DataFrame, group: tuple[str, ...] = ("file_name",),
                   col: str = "line") -> DataFrame:
    """Exact de-duplication of ``col`` within each group (one row per group and value)."""
    return df.select(*group, col).distinct()


def with_cleaned(df: DataFrame, src: str = "line", out: str = "cleaned") -> DataFrame:
    """Add ``out``: ``src`` cleaned by the ordered deletion rules."""
    return df.withColumn(out, T.clean_post(src))


def cleaned_posts(posts: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``cleaned`` (the cleaning rules) and ``tags`` (its ``#[A-Za-z0-9_]+`` matches)."""
    return with_cleaned(posts, line_col, "cleaned").withColumn("tags", T.hashtags("cleaned"))


def cleaning_run(corpus: DataFrame) -> DataFrame:
    """Distinct raw lines per film, with genre, title, cleaned text and hashtags."""
    films = only_suffix(corpus)
    distinct = distinct_lines(films)
    return (cleaned_posts(with_source(distinct))
            .select("file_name", "genre", "title", "line", "cleaned", "tags"))


def tag_occurrences(runs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept tag occurrence: tags wholly ``#[A-Za-z0-9]+`` (repeats kept)."""
    exploded = runs.select(*keys, F.explode("tags").alias("tag"))
    return exploded.where(T.is_plain_hashtag("tag"))


def hashtag_counts(runs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per tag (and per ``keys``), counted with map-side partial aggregation."""
    return tag_occurrences(runs, keys).groupBy(*keys, "tag").agg(F.count("*").alias("n"))


def top_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag ascending, ranked from 1."""
    top = counts.orderBy(F.col("n").desc(), F.col("tag").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("tag").asc())
    # The window runs over at most k rows produced by the top-k above.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "n")


def top_tags_per_group(counts: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Top ``k`` tags within each ``group`` value.

    A rank filter over a window is planned with a partial group limit before the
    shuffle, so each group's task only receives k rows per input partition.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        group, F.col("rank").cast("int").alias("rank"), "tag", "n")


def label_posts(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct (file_name, cleaned) with its tag-stripped text and label."""
    return label_texts(runs.select("file_name", "cleaned").distinct(), lexicon)


def label_texts(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every row with its tag-stripped ``cleaned`` text and label."""
    stripped = texts.withColumn("stripped", T.strip_hashtags("cleaned"))
    return label_by_lexicon(stripped, "stripped", lexicon, "label")


def reception_timeline(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per film and week, newly posted texts by label, their sums so far and the verdict so far.

    ``posts`` has ``file_name``, ``cleaned`` and ``created_at``. A film's text counts once, in
    the week (from Monday) in which it first appeared; weeks without a new text have no row.
    """
    first = posts.groupBy("file_name", "cleaned").agg(F.min("created_at").alias("first_at"))
    week = F.date_trunc("week", "first_at").cast("date")
    weekly = sentiment_counts(label_texts(first, lexicon).withColumn("week", week),
                              ("file_name", "week"))
    # A film has one row a week by now, so its window is small.
    so_far = Window.partitionBy("file_name").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    kinds = ("positive", "negative", "neutral")
    sums = weekly.select("file_name", "week", *kinds, *[
        F.sum(kind).over(so_far).alias(f"{kind}_so_far") for kind in kinds])
    return sums.withColumn("verdict", verdict(*[F.col(f"{kind}_so_far") for kind in kinds]))


def sentiment_counts(labelled: DataFrame, keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Positive, negative and neutral counts and their total per ``keys``."""
    label = F.col("label")
    return labelled.groupBy(*keys).agg(
        F.count_if(label == POSITIVE).alias("positive"),
        F.count_if(label == NEGATIVE).alias("negative"),
        F.count_if(label == NEUTRAL).alias("neutral"),
        F.count("*").alias("total"))


def verdict(pos: Column, neg: Column, neu: Column) -> Column:
    """Four-way reception verdict; the first matching rule wins.

    The first rule never compares positive with negative, so 1/100/2 is well received.
    """
    leaning_neutral = (neu > pos) | (neu > neg)
    return (F.when(leaning_neutral & (pos >= F.floor(neu / 2)), F.lit("well_received"))
            .when(leaning_neutral, F.lit("weak_opinion"))
            .when(pos > neg, F.lit("well_received"))
            .when(neg > pos, F.lit("poorly_received"))
            .otherwise(F.lit("undecided")))


def film_report(counts: DataFrame) -> DataFrame:
    """Per-film counts with genre, title and verdict."""
    return (with_source(counts)
            .withColumn("verdict", verdict(F.col("positive"), F.col("negative"),
                                           F.col("neutral")))
            .select("file_name", "genre", "title", "positive", "negative", "neutral",
                    "total", "verdict"))


def genre_priority(col: Column) -> Column:
    """Tie-break rank of a genre: its place in GENRE_PRIORITY, else after all of them."""
    expr = F.lit(len(GENRE_PRIORITY))
    for i, g in reversed(list(enumerate(GENRE_PRIORITY))):
        expr = F.when(col == g, F.lit(i)).otherwise(expr)
    return expr


def genre_popularity(films: DataFrame) -> DataFrame:
    """Pooled positive share per genre, truncated, and the single best-received genre."""
    pooled = (films.groupBy("genre")
              .agg(F.sum("positive").alias("positive"), F.sum("total").alias("total"))
              .withColumn("pct", F.expr("(positive * 100) div total").cast("bigint")))
    # The best genre is the minimum of (-pct, priority, name): one global aggregate
    # whose single row is broadcast and joined back on the genre.
    order_key = F.struct((-F.coalesce(F.col("pct"), F.lit(-1))).alias("neg_pct"),
                         genre_priority(F.col("genre")).alias("prio"),
                         F.col("genre").alias("genre"))
    best = pooled.agg(F.min(order_key)["genre"].alias("genre")).withColumn("_top", F.lit(True))
    flagged = pooled.join(F.broadcast(best), "genre", "left")
    return flagged.select("genre", "positive", "total", "pct",
                          F.coalesce(F.col("_top"), F.lit(False)).alias("is_top"))


def search_posts(df: DataFrame, tag: str, lang: str, since: str) -> DataFrame:
    """Posts in ``lang`` created at or after ``since`` whose hashtags include ``tag``.

    Tags are whole ``#[A-Za-z0-9_]+`` matches of the raw line, compared ignoring case.
    """
    wanted = tag.lower()
    has_tag = F.exists(T.hashtags("line"), lambda t: F.lower(t) == F.lit(wanted))
    since_ts = F.lit(since).cast("timestamp_ntz")
    return df.where((F.col("lang") == F.lit(lang)) & (F.col("created_at") >= since_ts)
                    & has_tag)


def extract_urls(df: DataFrame, keys: tuple[str, ...] = ("post_id", "file_name"),
                 col: str = "line") -> DataFrame:
    """One row per web address in ``col`` with its 0-based position among the line's."""
    return df.select(*keys, F.posexplode(T.web_addresses(col)).alias("pos", "url")).select(
        *keys, F.col("pos").cast("int").alias("pos"), "url")


def tag_sentiment(labelled_runs: DataFrame) -> DataFrame:
    """Per tag, how many labelled posts carrying it are positive, negative, neutral."""
    tagged = labelled_runs.select(
        "label", F.explode(F.array_distinct(T.hashtags("cleaned"))).alias("tag"))
    return sentiment_counts(tagged.where(T.is_plain_hashtag("tag")), ("tag",))
