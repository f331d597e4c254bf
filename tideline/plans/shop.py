"""Click-log and page-view jobs: hot items, sliding counts, disorder, browsing runs, page views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.parse import as_long, first_reason, is_integer_text
from tideline.functions.text import split_fields
from tideline.operators import approx, sequence, sessions, windows
from tideline.session import new_run_dir
from tideline.sources import files
from tideline.sources.keyed import write_keyed
from tideline.sources.tables import read_table

WINDOW_SIZE = "60 minutes"
WINDOW_SLIDE = "5 minutes"
TOP_N = 3
# Bucket of line numbers for running values over the whole log.
LINE_BUCKET = 1 << 16

# The five-column positional schema of the click log as its producer writes it.
BEHAVIOR_CSV_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("itemId", T.LongType()),
    T.StructField("categoryId", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])


def page_views(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """`pv` rows of the click log (case-sensitive) with their event time."""
    df = read_table(spark, folder, "user_behavior", ["item_id", "behavior", "ts", *extra])
    return (df.where(F.col("behavior") == "pv")
            .select("item_id", *extra, F.timestamp_seconds("ts").alias("event_time")))


def item_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views of every item in every one-hour window sliding by five minutes."""
    views = page_views(spark, folder)
    return windows.window_counts(views, "event_time", ["item_id"], WINDOW_SIZE, WINDOW_SLIDE, "view_count")


def rank_hot_items(counts: DataFrame, partition_by: list[str], n: int = TOP_N) -> DataFrame:
    return windows.top_n(counts, ["window_end", *partition_by],
                         [F.col("view_count").desc(), F.col("item_id").asc()], n)


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed items of each sliding window; ties to the smaller item id."""
    counts = item_sliding_counts(spark, folder)
    ranked = rank_hot_items(counts, [])
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_item_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Items that enter or leave the top three from one sliding window to the next."""
    now = hot_items(spark, folder).select("window_end", "item_id", "rank")
    before = now.withColumn("window_end", F.col("window_end") + F.expr(f"interval {WINDOW_SLIDE}"))
    # An item in both windows gives two rows here, one in a single one.
    both = now.withColumn("change", F.lit("entered")).unionByName(before.withColumn("change", F.lit("left")))
    return both.groupBy("window_end", "item_id").agg(
        F.min("change").alias("change"), F.min("rank").alias("rank"), F.count("*").alias("n")).where("n = 1").select(
        "window_end", "item_id", "change", "rank")


def user_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each user, parted by half an hour of silence, and what each held."""
    lines = read_table(spark, folder, "user_behavior", ["user_id", "item_id", "behavior", "ts"])

    def lines_with(behavior: str) -> Column:
        return F.count(F.when(F.col("behavior") == behavior, 1))

    return sessions.with_session_start(lines, ["user_id"], "ts", gap_seconds, name="start_ts").groupBy("user_id", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count("*").alias("n_lines"), F.count_distinct("item_id").alias("n_items"),
        lines_with("pv").alias("views"), lines_with("cart").alias("carts"), lines_with("fav").alias("favourites"),
        lines_with("buy").alias("purchases"))


def category_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed items of each category in each sliding window."""
    views = page_views(spark, folder, ("category_id",)).where(F.col("category_id").isNotNull())
    counts = windows.window_counts(views, "event_time", ["category_id", "item_id"], WINDOW_SIZE, WINDOW_SLIDE,
                                   "view_count")
    ranked = rank_hot_items(counts, ["category_id"])
    return ranked.select("window_end", "category_id", "rank", "item_id", "view_count")


def hot_items_approx(spark: SparkSession, folder: str, counters: int = 999) -> DataFrame:
    """Top three items per sliding window from bounded frequent-item summaries.

    Each reported count over-states the true count by at most N / (counters + 1),
    N being the window's views; with ``counters`` = 999 that is 0.1 % of N.
    """
    views = page_views(spark, folder)
    return approx.sliding_top_items(views, "event_time", "item_id", 3600, 300, TOP_N, counters)


def late_behavior_rows(spark: SparkSession, folder: str, delay_s: int = 0) -> DataFrame:
    """Lines whose event time is behind the ascending watermark at their arrival.

    The watermark of a line is the largest ts of all earlier lines minus the delay.
    """
    df = read_table(spark, folder, "user_behavior", ["line_no", "ts"])
    seen = sequence.running_before(df, [], [F.col("line_no")], F.floor(F.col("line_no") / LINE_BUCKET),
                                   F.col("ts"), "max", "max_before")
    wm = F.col("max_before") - F.lit(delay_s)
    return (seen.withColumn("watermark", wm.cast("long"))
            .where(F.col("ts") < F.col("watermark"))
            .select("line_no", "ts", "watermark", (F.col("watermark") - F.col("ts")).alias("lateness_s")))


def split_on_marker(spark: SparkSession, folder: str, marker: str = "buy") -> DataFrame:
    """Per user, the runs of non-purchase lines that a `buy` line closes.

    ``text`` lists the run's item ids in line order, each followed by a space.
    """
    df = read_table(spark, folder, "user_behavior", ["line_no", "user_id", "item_id", "behavior"])
    return sequence_runs(df, ["user_id"], F.col("line_no"), F.floor(F.col("line_no") / LINE_BUCKET),
                         F.coalesce(F.col("behavior") == marker, F.lit(False)), "item_id")


def sequence_runs(df: DataFrame, keys: list[str], order, bucket, is_marker, value: str) -> DataFrame:
    """Runs of values between markers, per key; only runs closed by a marker, empty runs skipped."""
    d = df.withColumn("_marker", is_marker)
    d = sequence.running_before(d, keys, [order], bucket, F.col("_marker").cast("int"), "sum", "_seg")
    values = d.where(~F.col("_marker"))
    runs = (values.groupBy(*keys, "_seg")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_list(F.struct(order.alias("o"), F.col(value).cast("string").alias("v"))))
                 .alias("_vals")))
    closers = d.where(F.col("_marker")).select(*keys, "_seg").distinct()
    closed = runs.join(closers, [*keys, "_seg"], "left_semi")
    ranked = sequence.number_rows(closed, keys, [F.col("_seg")], F.floor(F.col("_seg") / LINE_BUCKET), "_segment")
    text = F.concat_ws("", F.transform("_vals", lambda s: F.concat(F.coalesce(s["v"], F.lit("null")), F.lit(" "))))
    return ranked.select(*keys, (F.col("_segment") - 1).alias("segment"), F.col("n").cast("long").alias("n"),
                         text.alias("text"))


def read_behavior_csv(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The click log from headerless CSV files, by the declared positional schema (never inferred)."""
    return files.csv_scan(spark, path, BEHAVIOR_CSV_SCHEMA, header=False, streaming=streaming)


PV_MIN_EPOCH_S = 946684800
PV_MAX_EPOCH_S = 4102444800


def parse_pv_lines(lines: DataFrame, with_line: bool = False) -> DataFrame:
    """Type space-separated page-view lines: good rows typed, others with a reason."""
    # The fields come out of a generator, so that filters on later columns don't split the line again.
    d = lines.select("*", F.explode(F.array(split_fields(F.col("line"), " "))).alias("_f"))
    n = F.size(F.coalesce(F.col("_f"), F.array().cast("array<string>")))

    def g(i):
        return F.get(F.col("_f"), i)

    ts_ok = is_integer_text(g(4)) & as_long(g(4)).between(PV_MIN_EPOCH_S, PV_MAX_EPOCH_S - 1)
    reason = first_reason(
        (F.col("line").isNotNull(), "null line"),
        (n == 5, "expected 5 fields"),
        (g(0) != "", "empty userId"),
        (as_long(g(1)).isNotNull(), "itemId not an integer"),
        (as_long(g(2)).isNotNull(), "categoryId not an integer"),
        (g(3) != "", "empty behavior"),
        (ts_ok, "timestamp not epoch seconds"),
    )
    d = d.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())

    def typed(c):
        return F.when(F.col("ok"), c)

    return d.select(
        "line_no", "ok", "reason",
        typed(g(0)).alias("user_id"),
        typed(as_long(g(1))).alias("item_id"),
        typed(as_long(g(2))).alias("category_id"),
        typed(g(3)).alias("behavior"),
        typed(F.timestamp_seconds(as_long(g(4)))).alias("event_time"),
        *(["line"] if with_line else []),
    )


def pv_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every page-view line, typed when good and with a reason when not."""
    return parse_pv_lines(read_table(spark, folder, "pv_lines"))


def pv_window_counts(good: DataFrame) -> DataFrame:
    counts = windows.window_counts(good, "event_time", ["user_id"], "10 seconds", None, "pv_count")
    return counts.select(F.unix_millis("window_end").alias("time"), "user_id", "pv_count")


def user_pv_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per user per ten-second window, written to a table keyed by (time, user_id).

    Malformed lines are written, with their text and reason, to a quarantine folder.
    """
    parsed = parse_pv_lines(read_table(spark, folder, "pv_lines"), with_line=True)
    parsed.where(~F.col("ok")).select("line_no", "line", "reason").write.mode("errorifexists").parquet(
        new_run_dir(spark, "pv-lines-rejected"))
    counts = pv_window_counts(parsed.where("ok"))
    return write_keyed(spark, counts, new_run_dir(spark, "user-pv"), ["time", "user_id"])


HOT_ITEMS_SQL = """
WITH c AS (
  SELECT to_timestamp((ts // 300 + i) * 300) AS window_end, item_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) g(i)
  WHERE behavior = 'pv'
  GROUP BY 1, 2)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 3
"""

ITEM_SLIDING_COUNTS_SQL = """
SELECT to_timestamp((ts // 300 + i) * 300 - 3600) AS window_start,
       to_timestamp((ts // 300 + i) * 300) AS window_end, item_id, count(*) AS view_count
FROM user_behavior, range(1, 13) g(i)
WHERE behavior = 'pv'
GROUP BY 1, 2, 3
"""

CATEGORY_HOT_ITEMS_SQL = """
WITH c AS (
  SELECT to_timestamp((ts // 300 + i) * 300) AS window_end, category_id, item_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) g(i)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT window_end, category_id,
       row_number() OVER (PARTITION BY window_end, category_id ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 3
"""

LATE_BEHAVIOR_ROWS_SQL = """
WITH w AS (
  SELECT line_no, ts,
         max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM user_behavior)
SELECT line_no, ts, watermark, watermark - ts AS lateness_s FROM w WHERE ts < watermark
"""

SPLIT_ON_MARKER_SQL = """
WITH s AS (
  SELECT user_id, line_no, item_id, coalesce(behavior = 'buy', false) AS m,
         coalesce(sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM user_behavior),
runs AS (
  SELECT user_id, seg, count(*) AS n,
         string_agg(coalesce(CAST(item_id AS VARCHAR), 'null') || ' ', '' ORDER BY line_no) AS text
  FROM s WHERE NOT m GROUP BY 1, 2),
closed AS (SELECT DISTINCT user_id, seg FROM s WHERE m)
SELECT r.user_id, row_number() OVER (PARTITION BY r.user_id ORDER BY r.seg) - 1 AS segment, r.n, r.text
FROM runs r JOIN closed c USING (user_id, seg)
"""

USER_PV_WINDOWS_SQL = """
WITH f AS (
  SELECT line_no, line,
         string_split(regexp_replace(line, ' +$', ''), ' ') AS p
  FROM pv_lines),
g AS (
  SELECT p[1] AS user_id, TRY_CAST(p[5] AS BIGINT) AS ts
  FROM f
  WHERE line IS NOT NULL AND regexp_replace(line, ' +$', '') <> '' AND len(p) = 5
    AND p[1] <> '' AND p[4] <> ''
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[5], '[+-]?[0-9]+')
    AND TRY_CAST(p[5] AS BIGINT) BETWEEN 946684800 AND 4102444799)
SELECT (ts // 10 + 1) * 10000 AS time, user_id, count(*) AS pv_count FROM g GROUP BY 1, 2
"""

HOT_ITEMS_STREAM_SQL = """
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM user_behavior),
c AS (
  SELECT to_timestamp((ts // 300 + i) * 300) AS window_end, item_id, count(*) AS view_count
  FROM w, range(1, 13) g(i)
  WHERE behavior = 'pv' AND (wm IS NULL OR (ts // 300 + i) * 300 > wm)
  GROUP BY 1, 2)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 3
"""
