"""League reports over season and scorer files: titles per player and goals per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.sources import files
from tideline.sources.tables import PLAYER_SEASONS, TOP_SCORERS, read_table

# Positional schema of the headerless season file, and the header schema of the scorer file.
SEASON_CSV_SCHEMA = PLAYER_SEASONS
SCORER_CSV_SCHEMA = TOP_SCORERS


def season_counts(seasons: DataFrame) -> DataFrame:
    """Seasons (non-null ``season`` values) per player, highest first; names compared exactly."""
    return (seasons.groupBy("player").agg(F.count("season").alias("num"))
            .orderBy(F.col("num").desc()))


def player_season_counts(spark: SparkSession, folder: str) -> DataFrame:
    return season_counts(read_table(spark, folder, "player_seasons", ["season", "player"]))


def player_titles_from_csv(spark: SparkSession, season_csv: str, out_csv: str, n: int = 3) -> DataFrame:
    """The ``n`` players with the most seasons, read from the headerless season CSV, written as CSV."""
    seasons = files.csv_scan(spark, season_csv, SEASON_CSV_SCHEMA, header=False, quoted=True)
    top = season_counts(seasons).limit(n)
    files.csv_sink(top, out_csv, header=True, quoted=True)
    return files.csv_scan(spark, out_csv, T.StructType([T.StructField("player", T.StringType()),
                                                         T.StructField("num", T.LongType())]),
                          header=True, quoted=True)


def country_totals(scorers: DataFrame) -> DataFrame:
    """Goals of listed scorers per country (null is its own group), highest first."""
    return (scorers.groupBy("country").agg(F.sum("total_score").cast("long").alias("sum_total_score"))
            .orderBy(F.col("sum_total_score").desc_nulls_last()))


def country_goals_from_csv(spark: SparkSession, scorer_csv: str, out_csv: str) -> DataFrame:
    """Goals per country from the scorer CSV with header, written as CSV."""
    scorers = files.csv_scan(spark, scorer_csv, SCORER_CSV_SCHEMA, header=True, quoted=True)
    result = country_totals(scorers)
    files.csv_sink(result, out_csv, header=True, quoted=True)
    return files.csv_scan(spark, out_csv, T.StructType([T.StructField("country", T.StringType()),
                                                        T.StructField("sum_total_score", T.LongType())]),
                          header=True, quoted=True)


PLAYER_SEASON_COUNTS_SQL = "SELECT player, count(season) AS num FROM player_seasons GROUP BY player"
COUNTRY_GOALS_SQL = "SELECT country, sum(total_score)::BIGINT AS sum_total_score FROM top_scorers GROUP BY country"
