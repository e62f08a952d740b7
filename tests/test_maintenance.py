"""Kept reports, repaired stores, ratings and forecasts against plain Python.
All names and figures are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from matchlake.plans import combined, forecast, standings, store_repair
from matchlake.schemas import FULL_LAYOUT
from matchlake.session import fresh_dir
from matchlake.sources import landing, ledger_files, tables, writers


def delivery(**values):
    base = dict.fromkeys(["source_file", *FULL_LAYOUT], "1")
    return tuple({**base, "wides": "0", "player_out": "-", **values}.values())


def stored(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file", *FULL_LAYOUT]))


def test_every_player_gets_the_usual_spelling(spark):
    spellings = ["Ana Lu", "Ana Lu", "ana lu", "ANA LU", " Ana Lu", "Ána Lu", "Ana  Lu", "Bo ", " bo",
                 "-", " ", "", " - ", "Zed", "zed"]
    rng = random.Random(8)
    rows = [delivery(ballno=str(k), batter=rng.choice(spellings), bowler=rng.choice(spellings),
                     non_striker=rng.choice(spellings), player_out=rng.choice(spellings),
                     fielders="ana lu") for k in range(150)]
    places = [["source_file", *FULL_LAYOUT].index(c) for c in store_repair.PLAYER_COLUMNS]
    votes = Counter(n for row in set(rows) for n in {row[k] for k in places})
    best = defaultdict(list)
    for name, n in votes.items():
        if name.strip(" ") not in ("", "-"):
            plain = name.strip(" ")
            best[plain.lower()].append((-n if name == plain else 0, plain))
    usual = lambda n: min(best[n.strip(" ").lower()])[1] if n.strip(" ") not in ("", "-") else n
    expected = {tuple(usual(v) if k in places else v for k, v in enumerate(row))
                for row in rows}
    fixed = store_repair.repaired_deliveries(stored(spark, rows + rows[:40]))
    got = [tuple(r) for r in fixed.collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {tuple(r) for r in store_repair.repaired_deliveries(stored(spark, got)).collect()} == expected


def test_repeated_rows_are_compared_after_the_shuffle_only(spark):
    """Rows hardly repeat, so a task would otherwise hold all rows that it reads."""
    rows = stored(spark, [delivery(batter="A"), delivery(batter="A"), delivery(batter="B")])
    for once in (combined.unique_rows(rows, "batter"), store_repair.repaired_deliveries(rows)):
        plan = once._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" not in plan.rsplit("Exchange hashpartitioning", 1)[1]
        assert once.count() == 2


def test_finished_files_enter_their_ledgers_once(spark):
    header = "file name,process time\n"
    files = [(1, header + '12,2024-01-01 00:00:01\r\n\r\n"a, b.json",\n12\n007.json,x'), (2, ""),
             (3, header), (4, None)]
    at = lambda s, us=0: dt.datetime(2024, 5, 1, 10, 0, s, us, dt.timezone.utc)
    finished = [(1, "12.json", at(1)), (1, "13.json", at(9)), (1, "13.json", at(3)), (1, "7.json", at(3)),
                (1, 'q"x,.json', at(2, 5)), (9, "5.json", at(4)), (2, "5.json", at(4, 2)),
                (2, "4.json", at(4, 3))]
    files = spark.createDataFrame(files, "ledger_id long, content string")
    finished = spark.createDataFrame(finished, "ledger_id long, file_name string, finished_at timestamp")
    folder = fresh_dir(spark, "test_ledgers")
    time = lambda s: f"2024-05-01 10:00:0{s}"
    expected = [(1, 1, "12", "12.json", "2024-01-01 00:00:01"), (1, 2, "a, b.json", "a, b.json", ""),
                (1, 3, "12", "12.json", ""), (1, 4, "007.json", "007.json", "x"),
                (1, 5, 'q"x,.json', 'q"x,.json', time(2)), (1, 6, "13.json", "13.json", time(3)),
                (1, 7, "7.json", "7.json", time(3)), (2, 1, "5.json", "5.json", time(4)),
                (2, 2, "4.json", "4.json", time(4)), (9, 1, "5.json", "5.json", time(4))]
    for _ in range(2):  # the second run changes nothing
        ledger_files.write_ledger_files(ledger_files.with_finished(files, finished), folder)
        files = ledger_files.read_ledger_files(spark, folder)
        assert sorted(map(tuple, ledger_files.ledger_file_entries(files).collect())) == expected
        assert {r.ledger_id for r in files.collect()} == {1, 2, 3, 4, 9}


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return tables.landings(spark, f"{data_root}/sf0.01").toPandas()


def _forecasts(spark, landed):
    docs = landing.usable_documents(spark.createDataFrame(landed))
    return {(r.file_id, r.innings_no, r.over_no): r for r in
            forecast.innings_total_forecast(docs).collect()}


def test_forecasts_beat_the_mean_and_do_not_look_ahead(spark, landed):
    _, usable = bf.classify(landed)
    got = _forecasts(spark, landed)
    kind = {i: doc["info"]["match_type"] for _, i, doc in usable}
    totals = defaultdict(list)
    innings = {(r.file_id, r.innings_no): r.final_total for r in got.values()}
    for (i, _), total in innings.items():
        totals[kind[i]].append(total)
    naive = [abs(np.mean(totals[kind[r.file_id]]) - r.final_total) for r in got.values()]
    own = [abs(r.predicted_total - r.final_total) for r in got.values()]
    assert np.mean(own) <= 0.95 * np.mean(naive)
    assert all(r.predicted_total >= r.runs_so_far for r in got.values())

    # One match takes another course after its fifth over.
    name, changed, doc = next(u for u in usable if len(u[2]["innings"][0]["overs"]) > 8)
    doc = json.loads(json.dumps(doc))
    for over in doc["innings"][0]["overs"][5:]:
        for ball in over["deliveries"]:
            ball["runs"] = {"batter": 6, "extras": 0, "total": 6}
    doc["innings"] = doc["innings"][:1]
    other = landed[landed.file_name != name]
    row = landed[landed.file_name == name].tail(1).assign(content=json.dumps(doc))
    now = _forecasts(spark, pd.concat([other, row]))
    for over in range(1, 6):
        assert (now[changed, 1, over].predicted_total == got[changed, 1, over].predicted_total)
    assert now[changed, 1, 6].final_total != got[changed, 1, 6].final_total


def test_report_rests_on_rows_that_reads_can_divide(spark):
    rows = stored(spark, [delivery(season="2020"), delivery(season="2021")]).withColumn("file_id", F.lit(1))
    report = combined.season_summary_of_deliveries(rows)
    assert report.count() == 2
    assert "Scan ExistingRDD" not in report._jdf.queryExecution().executedPlan().toString()


def test_standings_of_every_month(spark, data_root):
    """Landings of the stored table plus made-up later ones: a corrected
    winner, a broken text and an empty file."""
    landed = tables.landings(spark, f"{data_root}/sf0.001").toPandas()
    _, usable = bf.classify(landed)
    (one, _, doc), (two, _, _), (three, _, _) = usable[:3]
    doc = json.loads(json.dumps(doc))
    doc["info"]["outcome"] = {"winner": doc["info"]["teams"][0]}
    end = landed.modified_at.max()
    later = lambda days: end + pd.Timedelta(days=days)
    more = [(one, later(40), 1, json.dumps(doc)), (two, later(40), 1, "{"), (two, later(80), 1, "{}"),
            (three, later(80), 0, ""), (one, later(41), 1, json.dumps(doc))]
    landed = pd.concat([landed, landed.head(3), pd.DataFrame(more, columns=landed.columns)])
    expected = set()
    months = landed.modified_at.dt.tz_localize(None).dt.to_period("M")
    for month in months.unique():
        figures = defaultdict(lambda: [0] * 6)
        for _, _, d in bf.classify(landed[months <= month])[1]:
            runs = Counter()
            for _, _, team, _, _, ball in bf.positioned(d):
                runs[team] += ball["runs"]["total"]
            out = d["info"].get("outcome") or {}
            for team in set(d["info"]["teams"]):
                winner = out.get("winner")
                own = (1, winner == team, winner not in (None, team),
                       winner is None and out.get("result") == "tie", runs[team],
                       sum(runs.values()) - runs[team])
                key = (bf.s(d["info"].get("season")), team)
                figures[key] = [a + b for a, b in zip(figures[key], own)]
        expected |= {(month.start_time.date(), *key, *f[:4], f[0] - sum(f[1:4]), *f[4:])
                     for key, f in figures.items()}
    rows = spark.createDataFrame(landed)
    got = standings.standings_history(standings.standings_changes(rows), rows.select(
        F.trunc("modified_at", "month").alias("month"))).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_names_without_case_and_accents(spark):
    names = ["Zoë Ray", "zoe ray", "ZOE RAY", "ZOE RAY", "Zoe Ray ", "Zoe-Ray"]
    rows = stored(spark, [delivery(match_number=str(k % 3), batter=n, bowler=n, runs_batter="2")
                          for k, n in enumerate(names)])
    got = {r.player_name: tuple(r)[1:] for r in combined.player_stats_collated(rows).collect()}
    bat = lambda m, runs: (m, runs, None, runs / m, None, "ZOE RAY (Batter)", None)
    assert got == {
        "ZOE RAY (Batter)": bat(3, 8), "Zoe Ray  (Batter)": bat(1, 2), "Zoe-Ray (Batter)": bat(1, 2),
        "ZOE RAY (Bowler)": (3, None, 4, None, 4 / 3, None, "ZOE RAY (Bowler)"),
        "Zoe Ray  (Bowler)": (3, None, 1, None, 1 / 3, None, "ZOE RAY (Bowler)"),
        "Zoe-Ray (Bowler)": (3, None, 1, None, 1 / 3, None, "ZOE RAY (Bowler)")}


def test_one_match_is_read_from_few_row_groups(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    rows = tables.delivery_rows(spark, sf001)
    writers.write_clustered(rows, f"{tmp_path}/store", "source_file", row_group_bytes=1 << 16)
    name = rows.agg(F.max("source_file")).first()[0]
    read = spark.read.parquet(f"{tmp_path}/store").where(F.col("source_file") == name)
    assert read.exceptAll(rows.where(F.col("source_file") == name)).count() == 0
    assert read.count() == rows.where(F.col("source_file") == name).count()
    groups = [meta.row_group(k) for meta in map(pq.read_metadata, (tmp_path / "store").glob("*.parquet"))
              for k in range(meta.num_row_groups)]
    may = [g.num_rows for g in groups if g.column(0).statistics.min <= name <= g.column(0).statistics.max]
    assert sum(may) < 0.3 * sum(g.num_rows for g in groups)
