"""Match results and batting cards against plain-Python versions over the
landed files (sf0.01 and the small table with repeated and missing values)."""

from collections import defaultdict

import pandas as pd
import pytest

import brute_force as bf
from compare import diff
from matchlake import queries
from matchlake.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    _, usable = bf.classify(tables.landings(spark, d).toPandas())
    return d, usable


def _cmp(spark_df, rows, columns):
    got = spark_df.toPandas()
    ref = pd.DataFrame(rows, columns=columns)
    assert diff(got[columns], ref) == []


def _innings_team(doc, n):
    inns = doc.get("innings") or []
    return bf.g(inns[n - 1], "team") if len(inns) >= n else None


def _innings_runs(doc, n):
    runs = [d["runs"]["total"] for _, i, _, _, _, d in bf.positioned(doc) if i == n]
    return sum(runs) if runs else None


def test_batting_scorecard(spark, case):
    d, usable = case
    cards = {}
    for _, fid, doc in usable:
        for seq, inn, _, _, _, dl in bf.positioned(doc):
            c = cards.setdefault((fid, inn, dl["batter"]), [0, 0, 0, 0, None])
            rb = dl["runs"]["batter"]
            c[0] += rb
            c[1] += 0 if "wides" in bf.extras_of(dl) else 1
            c[2] += rb == 4
            c[3] += rb == 6
            for kind, out, fielders in bf.dismissals(dl):
                if out is None:
                    continue
                c2 = cards.setdefault((fid, inn, out), [0, 0, 0, 0, None])
                if c2[4] is None:
                    c2[4] = (kind, [f for f in fielders if f is not None])
    rows = [(fid, inn, p, c[0], c[1], c[2], c[3], c[4][0] if c[4] else None,
             c[4][1] if c[4] else []) for (fid, inn, p), c in cards.items()]
    _cmp(queries.batting_scorecard(spark, d), rows,
         ["file_id", "innings_no", "player", "runs", "balls", "fours", "sixes", "how_out",
          "fielders"])


def _season(doc):
    return bf.s(bf.g(doc, "info", "season"))


def _named_counts(usable, path):
    per = defaultdict(lambda: [0, set(), 0, set()])
    for _, _, doc in usable:
        names = {x for x in (bf.g(doc, *path) or []) if x is not None}
        for n in names:
            r = per[n]
            r[0] += 1
            r[1].add(_season(doc))
            r[2] += len(names) > 1
            r[3] |= names - {n}
    return per


def test_fielder_dismissals(spark, case):
    d, usable = case
    per = defaultdict(lambda: [0, 0, 0, 0, set()])
    for _, fid, doc in usable:
        for *_, dl in bf.positioned(doc):
            for kind, _, fielders in bf.dismissals(dl):
                for f in {x for x in fielders if x is not None}:
                    r = per[f]
                    r[0] += kind == "caught"
                    r[1] += kind == "run out"
                    r[2] += kind == "stumped"
                    r[3] += 1
                    r[4].add(fid)
    rows = [(f, r[0], r[1], r[2], r[3], len(r[4])) for f, r in per.items()]
    _cmp(queries.fielder_dismissals(spark, d), rows,
         ["fielder", "catches", "run_outs", "stumpings", "dismissals", "matches"])


def test_over_by_over_runs(spark, case):
    d, usable = case
    overs = {}
    for _, fid, doc in usable:
        for seq, inn, _, ov, _, dl in bf.positioned(doc):
            r = overs.setdefault((fid, inn, ov), [dl["bowler"], 0, 0, 0])
            r[1] += dl["runs"]["total"]
            r[2] += len(bf.dismissals(dl))
            r[3] += 1
    rows, running = [], defaultdict(int)
    for (fid, inn, ov), r in sorted(overs.items()):
        running[(fid, inn)] += r[1]
        rows.append((fid, inn, ov, r[0], r[1], r[2], r[3], running[(fid, inn)]))
    _cmp(queries.over_by_over_runs(spark, d), rows,
         ["file_id", "innings_no", "over_no", "bowler", "runs", "wickets", "deliveries",
          "cumulative_runs"])


def test_batter_milestones(spark, case):
    d, usable = case
    cards = {}
    seasons = {fid: _season(doc) for _, fid, doc in usable}
    for _, fid, doc in usable:
        for seq, inn, _, _, _, dl in bf.positioned(doc):
            c = cards.setdefault((fid, inn, dl["batter"]), [0, False])
            c[0] += dl["runs"]["batter"]
            for _, out, _ in bf.dismissals(dl):
                if out is not None:
                    cards.setdefault((fid, inn, out), [0, False])[1] = True
    per = defaultdict(list)
    for (fid, _, p), (runs, out) in cards.items():
        per[(seasons[fid], p)].append((runs, out))
    rows = [(s, p, len(v), sum(not o for _, o in v), sum(r for r, _ in v), max(r for r, _ in v),
             sum(50 <= r < 100 for r, _ in v), sum(r >= 100 for r, _ in v))
            for (s, p), v in per.items()]
    _cmp(queries.batter_milestones(spark, d), rows,
         ["season", "batter", "innings", "not_outs", "runs", "highest", "fifties", "hundreds"])


def test_bowling_spells(spark, case):
    d, usable = case
    per_over = defaultdict(lambda: [0, 0, 0])
    for _, fid, doc in usable:
        for _, inn, _, ov, _, dl in bf.positioned(doc):
            e = bf.extras_of(dl)
            r = per_over[(fid, inn, dl["bowler"], ov)]
            r[0] += not ("wides" in e or "noballs" in e)
            r[1] += dl["runs"]["batter"] + (e.get("wides") or 0) + (e.get("noballs") or 0)
            r[2] += sum(1 for k, _, _ in bf.dismissals(dl) if k not in bf.NOT_BOWLER)
    by_bowler = defaultdict(list)
    for (fid, inn, bowler, ov), r in per_over.items():
        by_bowler[(fid, inn, bowler)].append((ov, r))
    rows = []
    for (fid, inn, bowler), overs in by_bowler.items():
        spell, prev, cur = 0, None, None
        for ov, (balls, runs, wkts) in sorted(overs, key=lambda x: x[0]):
            if prev is None or ov - prev > 2:
                if cur:
                    rows.append(cur)
                spell += 1
                cur = [fid, inn, bowler, spell, ov, ov, 0, 0, 0, 0]
            cur[5] = ov
            cur[6] += 1
            cur[7] += balls
            cur[8] += runs
            cur[9] += wkts
            prev = ov
        rows.append(cur)
    _cmp(queries.bowling_spells(spark, d), [tuple(r) for r in rows],
         ["file_id", "innings_no", "bowler", "spell_no", "first_over", "last_over", "overs",
          "balls", "runs_conceded", "wickets"])


def test_bowling_spells_on_a_built_match(spark):
    """A made-up match whose bowlers do bowl spells: A bowls overs 1, 3, 7
    and 8 (two spells), B overs 2, 4 and 6 (one spell), C over 5."""
    import datetime as dt
    import json

    from matchlake.plans import scorecards
    from matchlake.schemas import LANDING
    from matchlake.sources import landing

    bowlers = ["A", "B", "A", "B", "C", "B", "A", "A"]
    overs = [{"over": i, "deliveries": [
        {"batter": "X", "bowler": b, "non_striker": "Y", "runs": {"batter": 1, "extras": 0, "total": 1}},
        {"batter": "Y", "bowler": b, "non_striker": "X", "runs": {"batter": 0, "extras": 1, "total": 1},
         "extras": {"wides": 1}},
        {"batter": "Y", "bowler": b, "non_striker": "X", "runs": {"batter": 0, "extras": 0, "total": 0},
         "wickets": [{"kind": "bowled", "player_out": "Y"}] if i == 0 else []},
    ]} for i, b in enumerate(bowlers)]
    doc = {"info": {"season": "2020", "teams": ["T1", "T2"], "venue": "V"},
           "innings": [{"team": "T1", "overs": overs}]}
    text = json.dumps(doc)
    lands = spark.createDataFrame(
        [("700001.json", dt.datetime(2024, 1, 1), len(text), text)], LANDING)
    got = sorted(tuple(r) for r in scorecards.bowling_spells(
        landing.usable_documents(lands)).collect())
    assert got == [
        (700001, 1, "A", 1, 1, 3, 2, 4, 4, 1),
        (700001, 1, "A", 2, 7, 8, 2, 4, 4, 0),
        (700001, 1, "B", 1, 2, 6, 3, 6, 6, 0),
        (700001, 1, "C", 1, 5, 5, 1, 2, 2, 0),
    ]
