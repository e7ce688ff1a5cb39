import numpy as np
import pytest

from spark_insights.plans import league
from spark_insights.sources.tables import read_table
from tests.conftest import duck


def _team(name: str) -> str:
    for part in ("Women", "Ladies", "Belles"):
        name = name.replace(part, "")
    return name.strip()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_association_brute_force(spark, data_root, table_set):
    d = f"{data_root}/{table_set}"
    m = read_table(spark, d, "league_matches").toPandas().drop_duplicates()
    s = read_table(spark, d, "league_standings").toPandas().drop_duplicates()
    m = m[m.tier == 1].assign(team=m.home_team_name.map(_team))
    a = m.groupby(["division", "season", "team"], as_index=False).agg(mean_attendance=("attendance", "mean"))
    s = s[s.tier == 1].assign(team=s.team_name.map(_team)).groupby(["division", "season", "team"], as_index=False).agg(
        points=("points", "max"))
    a = a.merge(s, on=["division", "season", "team"], how="left").sort_values(["division", "team", "season"])
    a["lagged"] = a.groupby(["division", "team"])["points"].shift(1)
    p = a[(a.season != "2020-2021") & a.lagged.notna() & a.mean_attendance.notna()]
    got = {r.method: r for r in league.attendance_vs_prior_points(spark, d).collect()}
    if len(p) < 3:
        return
    r = np.corrcoef(p.lagged, p.mean_attendance)[0, 1]
    assert got["pooled"].pairs == len(p) and got["pooled"].r == pytest.approx(r, abs=1e-9)
    c = p.assign(cx=p.lagged - p.groupby(["division", "team"]).lagged.transform("mean"),
                 cy=p.mean_attendance - p.groupby(["division", "team"]).mean_attendance.transform("mean"))
    rm = (c.cx * c.cy).sum() / np.sqrt((c.cx ** 2).sum() * (c.cy ** 2).sum())
    k = p.groupby(["division", "team"]).ngroups
    assert got["repeated_measures"].r == pytest.approx(rm, abs=1e-9)
    assert got["repeated_measures"].df == len(p) - k - 1 and got["pooled"].teams == k


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_rebuilt_tables_match_reference_sql_and_laws(spark, data_root, table_set, tmp_path):
    d = f"{data_root}/{table_set}"
    got = league.league_table_rebuild(spark, d, str(tmp_path / "out")).toPandas()
    expected = duck(league.LEAGUE_TABLE_REBUILD_SQL, d, ("league_matches", "league_standings"))

    def rows(frame):
        return sorted((*(int(v) if isinstance(v, (int, np.integer)) else v for v in r[:-1]),
                       None if r[-1] is None else tuple(r[-1])) for r in frame.itertuples(index=False))
    assert rows(got) == rows(expected[list(got.columns)])
    assert (got.played == got.wins + got.draws + got.losses).all()
    sums = got.groupby(["division", "season", "tier"])[["goals_for", "goals_against"]].sum()
    assert (sums.goals_for == sums.goals_against).all()
    differences = spark.read.parquet(str(tmp_path / "out" / "differences"))
    assert differences.count() == sum(x is None or len(x) > 0 for x in got.differing)


def test_every_planted_difference_is_reported(spark):
    matches = [(1, 1, 2, 3, 1), (1, 1, 2, 3, 1), (2, 2, 1, 0, 0), (3, 1, 3, None, 2), (4, 3, 2, 2, 5)]
    m = spark.createDataFrame([("D", "S", 1, *r) for r in matches], "division string, season string, tier long, match_id long, "
                              "home_team_id long, away_team_id long, home_team_score long, away_team_score long")
    stored = [(1, 2, 1, 1, 0, 3, 1, 2, 4, 0), (2, 3, 1, 1, 1, 6, 5, 1, 3, -1), (4, 0, 0, 0, 0, None, 0, 0, 0, 0)]
    s = spark.createDataFrame([("D", "S", 1, *r) for r in stored],
                              "division string, season string, tier long, team_id long, " + ", ".join(f"{c} long" for c in league.TABLE_COLUMNS)
                              + ", point_adjustment long")
    got = {r.team_id: r for r in league.rebuilt_tables(m, s).collect()}
    assert {t: r.differing for t, r in got.items()} == {1: [], 2: [], 3: None, 4: ["goals_for"]}
    assert tuple(got[2][4:12]) == (3, 1, 1, 1, 6, 5, 1, 3)
    assert tuple(got[3][4:12]) == (1, 0, 0, 1, 2, 5, -3, 0)
