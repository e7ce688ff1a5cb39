"""League matches and standings: attendance per team and season, standings, and the
association between a season's attendance and the previous season's points.

Team names drift between seasons ("Foo Ladies", "Foo Women", "Foo"); every job keys teams
by the name with those suffixes removed. Windows are partitioned by team, so each task
orders only one team's handful of seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions.strings import remove_literals
from spark_insights.operators.stats import correlation_test, loess_trend, repeated_measures_corr
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

# Literal, case-sensitive name parts removed to identify a team across seasons.
TEAM_SUFFIXES = ("Women", "Ladies", "Belles")
EXCLUDED_SEASONS = ("2020-2021",)


def team_name(col: str) -> F.Column:
    return remove_literals(col, TEAM_SUFFIXES)


def attendance_frame(matches: DataFrame, exclude: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    # Rows sharing a match_id are identical copies, so a hash distinct removes them.
    m = matches.distinct().where(F.col("tier") == 1)
    if exclude:
        m = m.where(~F.col("season").isin(list(exclude)))
    return m.groupBy("division", "season", team_name("home_team_name").alias("team")).agg(
        F.count(F.lit(1)).alias("matches"), F.count("attendance").alias("attended"),
        F.avg("attendance").alias("mean_attendance"))


def team_season_attendance(spark: SparkSession, data_dir: str, exclude: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """Mean home attendance per (division, season, team) in the top tier."""
    return attendance_frame(read_table(spark, data_dir, "league_matches"), exclude)


def top_tier_standings(standings: DataFrame) -> DataFrame:
    # Rows sharing (division, season, team_id, tier) are identical copies.
    return standings.distinct().where(F.col("tier") == 1).withColumn(
        "team", team_name("team_name"))


def standings_frame(standings: DataFrame) -> DataFrame:
    s = top_tier_standings(standings)
    gd = s.groupBy("division", "team").agg(F.avg("goal_difference").alias("__gd"))
    gd = gd.withColumn("gd_order", F.row_number().over(
        Window.partitionBy("division").orderBy("__gd", "team")).cast("int"))
    s = s.join(gd.select("division", "team", "gd_order"), ["division", "team"])
    stack = Window.partitionBy("division", "season").orderBy("team", "team_id").rowsBetween(
        Window.unboundedPreceding, -1)
    s = s.withColumn("points_lower", F.coalesce(F.sum("points").over(stack), F.lit(0)).cast("long"))
    return s.select("division", "season", "team_id", "team", "position", "points", "goal_difference", "gd_order",
                    "points_lower", (F.col("points_lower") + F.col("points")).alias("points_upper"))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-tier standings with a goal-difference team order and points stacked by team name."""
    return standings_frame(read_table(spark, data_dir, "league_standings"))


def lagged_pairs(matches: DataFrame, standings: DataFrame, exclude: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """(division, season, team, lagged_points, mean_attendance) complete pairs.

    Points lag by the team's previous attendance row, across gaps, before seasons are excluded.
    """
    a = attendance_frame(matches, ())
    pts = top_tier_standings(standings).groupBy("division", "season", "team").agg(F.max("points").alias("points"))
    a = a.join(pts, ["division", "season", "team"], "left")
    w = Window.partitionBy("division", "team").orderBy("season")
    a = a.withColumn("lagged_points", F.lag("points").over(w))
    if exclude:
        a = a.where(~F.col("season").isin(list(exclude)))
    return a.where(F.col("lagged_points").isNotNull() & F.col("mean_attendance").isNotNull()).select(
        "division", "season", "team", F.col("lagged_points").cast("double").alias("lagged_points"), "mean_attendance")


def association_frame(pairs: DataFrame) -> DataFrame:
    """Rows 'pooled' (Pearson, df = N - 2, with interval) and 'repeated_measures' (within team)."""
    from spark_insights.operators.aggregates import attach_scalars
    keyed = pairs.withColumn("subject", F.concat_ws("\u0001", "division", "team"))
    teams = keyed.agg(F.count_distinct("subject").alias("teams"))
    pooled = attach_scalars(correlation_test(keyed, "lagged_points", "mean_attendance"), teams).select(
        F.lit("pooled").alias("method"), "pairs", "teams", "r", "df", "t", "p_value", "ci_low", "ci_high")
    rm = repeated_measures_corr(keyed, "subject", "lagged_points", "mean_attendance").select(
        F.lit("repeated_measures").alias("method"), "pairs", F.col("subjects").alias("teams"), "r", "df", "t", "p_value",
        F.lit(None).cast("double").alias("ci_low"), F.lit(None).cast("double").alias("ci_high"))
    return pooled.unionByName(rm)


def attendance_vs_prior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and within-team correlation of mean attendance with the previous season's points."""
    pairs = lagged_pairs(read_table(spark, data_dir, "league_matches"), read_table(spark, data_dir, "league_standings"))
    return association_frame(pairs)


def attendance_points_trend(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """LOESS trend of mean attendance against prior-season points."""
    pairs = lagged_pairs(read_table(spark, data_dir, "league_matches"), read_table(spark, data_dir, "league_standings"))
    return loess_trend(pairs, "lagged_points", "mean_attendance", points, span)


TABLE_COLUMNS = ("played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference", "points")


def team_results(matches: DataFrame) -> DataFrame:
    """Two rows per played match, one for each side: its goals and the other side's.

    A match is played when both scores are known. Copies of a match count once.
    """
    played = matches.dropDuplicates(["match_id"]).where(
        F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
    sides = [F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team_score").alias("goals_for"),
                      F.col(f"{other}_team_score").alias("goals_against"))
             for own, other in (("home", "away"), ("away", "home"))]
    return played.select("division", "season", "tier", F.inline(F.array(*sides)))


def rebuilt_tables(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """League tables computed from the results, compared with the stored ones.

    Results and stored rows are stacked and grouped by team, so a team that only one of them knows
    keeps its row, and null keys match each other.

    Returns:
        One row per division, season, tier and team: ``TABLE_COLUMNS`` from the results, with 3 points
        for a win, 1 for a draw and the stored adjustment, and ``differing``: those columns whose
        stored value is another, null without a stored row.
    """
    keys = ["division", "season", "tier", "team_id"]
    results, stored = team_results(matches), standings.select(
        *keys, F.struct(*TABLE_COLUMNS, "point_adjustment").alias("stored"))
    both = results.unionByName(stored, allowMissingColumns=True)
    margin = F.col("goals_for") - F.col("goals_against")
    found = both.groupBy(*keys).agg(
        F.count(margin).alias("played"), F.count_if(margin > 0).alias("wins"), F.count_if(margin == 0).alias("draws"),
        F.count_if(margin < 0).alias("losses"), F.coalesce(F.sum("goals_for"), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).alias("goals_against"), F.max("stored").alias("stored"))
    points = 3 * F.col("wins") + F.col("draws") + F.coalesce("stored.point_adjustment", F.lit(0))
    found = found.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn("points", points)
    other = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), c) for c in TABLE_COLUMNS]))
    return found.select(*keys, *TABLE_COLUMNS, F.when(F.col("stored").isNotNull(), other).alias("differing"))


def league_table_rebuild(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild every season's league table from the results and compare it with the stored standings.

    Writes ``tables`` and, for the teams whose stored row differs or is missing, ``differences``
    under ``output_dir``. Returns the rebuilt tables as written.
    """
    out = output_dir or scratch_path(spark, "league_table_rebuild")
    rebuilt_tables(read_table(spark, data_dir, "league_matches"), read_table(spark, data_dir, "league_standings")).write.parquet(
        f"{out}/tables")
    tables = spark.read.parquet(f"{out}/tables")
    tables.where(F.col("differing").isNull() | (F.size("differing") > 0)).write.parquet(f"{out}/differences")
    return tables


def league_panel_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Attendance, standings, trend and association end to end; returns the association rows."""
    out = output_dir or scratch_path(spark, "league_panel_report")
    matches = read_table(spark, data_dir, "league_matches")
    standings = read_table(spark, data_dir, "league_standings")
    attendance_frame(matches).write.parquet(f"{out}/attendance")
    standings_frame(standings).write.parquet(f"{out}/standings")
    pairs = lagged_pairs(matches, standings)
    pairs.write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    loess_trend(pairs, "lagged_points", "mean_attendance", band=True).write.parquet(f"{out}/trend")
    return association_frame(pairs)


def _team_sql(c: str) -> str:
    return f"regexp_replace(replace(replace(replace({c}, 'Women', ''), 'Ladies', ''), 'Belles', ''), '^\\s+|\\s+$', '', 'g')"


# Reference SQL (DuckDB): top-tier home attendance per team and season, 2020-2021 excluded.
TEAM_SEASON_ATTENDANCE_SQL = f"""
WITH m AS (SELECT * FROM league_matches QUALIFY row_number() OVER (PARTITION BY match_id) = 1)
SELECT division, season, {_team_sql('home_team_name')} AS team, count(*) AS matches, count(attendance) AS attended,
       avg(attendance) AS mean_attendance
FROM m WHERE tier = 1 AND season NOT IN ('2020-2021') GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): top-tier standings with goal-difference order and stacked points.
SEASON_STANDINGS_SQL = f"""
WITH s AS (SELECT *, {_team_sql('team_name')} AS team FROM league_standings WHERE tier = 1
           QUALIFY row_number() OVER (PARTITION BY division, season, team_id, tier) = 1),
g AS (SELECT division, team, CAST(row_number() OVER (PARTITION BY division ORDER BY avg(goal_difference), team) AS INTEGER)
      AS gd_order FROM s GROUP BY division, team),
j AS (SELECT s.*, g.gd_order FROM s JOIN g USING (division, team))
SELECT division, season, team_id, team, position, points, goal_difference, gd_order,
       CAST(coalesce(sum(points) OVER (PARTITION BY division, season ORDER BY team, team_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS points_lower,
       CAST(coalesce(sum(points) OVER (PARTITION BY division, season ORDER BY team, team_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + points AS BIGINT) AS points_upper
FROM j
"""

# Reference SQL (DuckDB): league tables rebuilt from the results, with the stored columns that differ.
LEAGUE_TABLE_REBUILD_SQL = f"""
WITH m AS (SELECT DISTINCT ON (match_id) * FROM league_matches),
p AS (SELECT * FROM m WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL),
t AS (SELECT division, season, tier, home_team_id AS team_id, home_team_score AS f, away_team_score AS a FROM p
      UNION ALL SELECT division, season, tier, away_team_id, away_team_score, home_team_score FROM p),
g AS (SELECT division, season, tier, team_id, count(*) AS played, count(*) FILTER (f > a) AS wins,
             count(*) FILTER (f = a) AS draws, count(*) FILTER (f < a) AS losses, CAST(sum(f) AS BIGINT) AS goals_for,
             CAST(sum(a) AS BIGINT) AS goals_against FROM t GROUP BY ALL),
s AS (SELECT DISTINCT * FROM league_standings),
j AS (SELECT division, season, tier, team_id, {", ".join(f"coalesce(g.{c}, 0) AS {c}" for c in TABLE_COLUMNS[:6])},
             coalesce(g.goals_for - g.goals_against, 0) AS goal_difference,
             coalesce(3 * g.wins + g.draws, 0) + coalesce(s.point_adjustment, 0) AS points, s.team_id IS NOT NULL AS known,
             {", ".join(f"s.{c} AS stored_{c}" for c in TABLE_COLUMNS)}
      FROM g FULL JOIN s USING (division, season, tier, team_id))
SELECT division, season, tier, team_id, {", ".join(TABLE_COLUMNS)}, CASE WHEN known THEN list_filter(
       [{", ".join(f"CASE WHEN {c} IS DISTINCT FROM stored_{c} THEN '{c}' END" for c in TABLE_COLUMNS)}],
       lambda x: x IS NOT NULL) END AS differing
FROM j
"""
