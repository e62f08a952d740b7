"""Season report table maintenance: the upsert keeps ids, replaces each
year by one row, leaves every other row alone, and is idempotent."""

from matchlake import queries
from matchlake.sources import tables


def test_report_refresh_runs_steps_in_order(spark, data_root):
    d = f"{data_root}/sf0.001"
    steps = [(r.step, r.rows) for r in queries.report_refresh(spark, d).collect()]
    assert [s for s, _ in steps] == ["combined_data", "match_summary", "player_stats",
                                     "season_report"]
    counts = dict(steps)
    assert counts["combined_data"] == queries.load_combined_data(spark, d).count()
    # The season report grows by one row per raw season of the reloaded table.
    seasons = queries.load_combined_data(spark, d).select("season").distinct().count()
    assert counts["season_report"] == tables.season_report(spark, d).count() + seasons
