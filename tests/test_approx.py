"""One-pass approximate figures against exact DuckDB counts, within each
figure's stated error allowance, on sf0.01 and the small odd table."""

import math

import pytest

from compare import duckdb_result
from matchlake import queries

RUNS = "CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN CAST(runs_batter AS BIGINT) ELSE 0 END"


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _within(estimate, exact, share=0.05):
    return abs(estimate - exact) <= math.ceil(share * exact)


def test_matches_per_batter(spark, data_dir):
    got = {r.batter: r.matches for r in queries.approx_matches_per_batter(spark, data_dir).collect()}
    exact = duckdb_result(data_dir, "SELECT batter, COUNT(DISTINCT source_file) AS m "
                                    "FROM delivery_rows GROUP BY batter")
    assert set(got) == set(exact.batter)
    assert all(_within(got[b], m) for b, m in zip(exact.batter, exact.m))


def test_players_by_season(spark, data_dir):
    got = {r.season: r for r in queries.approx_players_by_season(spark, data_dir).collect()}
    exact = duckdb_result(data_dir, """
        SELECT season, COUNT(DISTINCT batter) AS batters, COUNT(DISTINCT bowler) AS bowlers,
               (SELECT COUNT(DISTINCT n) FROM (SELECT batter AS n FROM delivery_rows d2
                 WHERE d2.season = d.season UNION ALL SELECT non_striker FROM delivery_rows d3
                 WHERE d3.season = d.season UNION ALL SELECT bowler FROM delivery_rows d4
                 WHERE d4.season = d.season)) AS players
        FROM delivery_rows d GROUP BY season""")
    assert set(got) == set(exact.season)
    for r in exact.itertuples(index=False):
        g = got[r.season]
        assert _within(g.batters, r.batters) and _within(g.bowlers, r.bowlers)
        assert _within(g.players, r.players)


def test_top_run_scorers(spark, data_dir):
    got = {r.batter: r.runs for r in queries.approx_top_run_scorers(spark, data_dir).collect()}
    exact = duckdb_result(data_dir, f"SELECT batter, SUM({RUNS}) AS runs FROM delivery_rows "
                                    "GROUP BY batter")
    total = exact.runs.sum()
    assert len(got) <= 100
    runs = dict(zip(exact.batter, exact.runs))
    assert all(b in got for b, r in runs.items() if r >= 0.01 * total)
    assert all(runs[b] <= est <= runs[b] + 0.001 * total for b, est in got.items())


def test_innings_quantiles(spark, data_dir):
    got = queries.approx_innings_quantiles(spark, data_dir).collect()
    totals = queries.innings_totals(spark, data_dir).select("file_id", "runs")
    types = queries.match_headers(spark, data_dir).select("file_id", "match_type")
    by_type = {}
    for r in totals.join(types, "file_id").where("match_type IS NOT NULL").collect():
        by_type.setdefault(r.match_type, []).append(r.runs)
    assert {r.match_type for r in got} == set(by_type)
    for r in got:
        values = sorted(by_type[r.match_type])
        n = len(values)
        assert r.innings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
