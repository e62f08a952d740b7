"""The basic and reported layouts, dismissal rows and the per-match CSV
export, against plain-Python versions and an exact round trip."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import diff
from matchlake import queries
from matchlake.schemas import BASIC_LAYOUT, FULL_LAYOUT, REPORTED_LAYOUT
from matchlake.sources import tables

NOT_CREDITED = {"run out", "retired hurt", "retired out", "retired not out",
                "obstructing the field"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    _, usable = bf.classify(tables.landings(spark, d).toPandas())
    return d, usable


def _cmp(spark_df, ref: pd.DataFrame):
    got = spark_df.toPandas()
    assert diff(got, ref[list(got.columns)]) == []


def test_deliveries_basic(spark, case):
    d, usable = case
    full = bf.deliveries_full(usable)
    own = {fid: (bf.i(bf.g(doc, "info", "event", "match_number")), bf.s(bf.g(doc, "info", "city")))
           for _, fid, doc in usable}
    full["match_number"] = [own[f][0] for f in full.file_id]
    full["city"] = [own[f][1] for f in full.file_id]
    full["ballno"] = full["delivery_seq"]
    got = queries.deliveries_basic(spark, d)
    assert got.columns == ["file_id", "delivery_seq", *BASIC_LAYOUT]
    _cmp(got, full)


def test_deliveries_reported(spark, case):
    d, usable = case
    full = bf.deliveries_full(usable)
    own, per_delivery = {}, {}
    for _, fid, doc in usable:
        info = doc.get("info") or {}
        outcome = (bf.g(info, "outcome", "winner"), bf.g(info, "outcome", "result"))
        own[fid] = (bf.i(bf.g(info, "event", "match_number")), bf.s(bf.g(info, "city")),
                    next((x for x in outcome if x is not None), ""))
        for seq, *_, dl in bf.positioned(doc):
            per_delivery[(fid, seq)] = (bf.i(bf.g(dl, "runs", "extras")),
                                        bf.g(dl, "kind") if bf.g(dl, "kind") is not None else "",
                                        bf.g(dl, "player_out")
                                        if bf.g(dl, "player_out") is not None else "")
    keys = list(zip(full.file_id, full.delivery_seq))
    full["match_number"] = [own[f][0] for f in full.file_id]
    full["city"] = [own[f][1] for f in full.file_id]
    full["winner"] = [own[f][2] for f in full.file_id]
    full["runs_extras"] = [per_delivery[k][0] for k in keys]
    full["kind"] = [per_delivery[k][1] for k in keys]
    full["player_out"] = [per_delivery[k][2] for k in keys]
    got = queries.deliveries_reported(spark, d)
    assert got.columns == ["file_id", "delivery_seq", *REPORTED_LAYOUT]
    _cmp(got, full)


def test_wicket_details(spark, case):
    d, usable = case
    rows = []
    for _, fid, doc in usable:
        for seq, inn, _, _, _, dl in bf.positioned(doc):
            for n, (kind, out, fielders) in enumerate(bf.dismissals(dl), start=1):
                rows.append((fid, seq, n, inn, kind, out, fielders, dl["bowler"],
                             None if kind is None else kind not in NOT_CREDITED))
    ref = pd.DataFrame(rows, columns=["file_id", "delivery_seq", "wicket_no", "innings_no",
                                      "kind", "player_out", "fielders", "bowler",
                                      "credited_to_bowler"])
    _cmp(queries.wicket_details(spark, d), ref)


def test_export_round_trip(spark, case):
    d, _ = case
    back = queries.export_match_csvs(spark, d)
    full = queries.deliveries_full(spark, d)
    as_text = full.select(
        "file_id", (F.col("delivery_seq") + 1).alias("line_no"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in FULL_LAYOUT])
    assert back.columns == as_text.columns
    assert back.exceptAll(as_text).count() == 0
    assert as_text.exceptAll(back).count() == 0


KNOWN_EXTRAS = {"wides", "noballs", "legbyes", "byes", "penalty"}


def test_delivery_anomalies(spark, case):
    d, usable = case
    rows = []
    for _, fid, doc in usable:
        for seq, *_, dl in bf.positioned(doc):
            extras = bf.extras_of(dl)
            summed = sum(v or 0 for v in extras.values())
            wk = bf.g(dl, "wickets")
            found = {
                "extras_mismatch": bf.i(bf.g(dl, "runs", "extras")) is not None
                and bf.i(bf.g(dl, "runs", "extras")) != summed,
                "total_mismatch": dl["runs"]["total"] != dl["runs"]["batter"] + summed,
                "multiple_wickets": isinstance(wk, list) and len(wk) > 1,
                "empty_wickets": isinstance(wk, list) and len(wk) == 0,
                "delivery_level_wicket": bf.g(dl, "kind") is not None
                or bf.g(dl, "player_out") is not None,
                "unknown_extra": any(k not in KNOWN_EXTRAS for k in extras),
            }
            rows += [(fid, seq, a) for a, hit in found.items() if hit]
    ref = pd.DataFrame(rows, columns=["file_id", "delivery_seq", "anomaly"])
    _cmp(queries.delivery_anomalies(spark, d).select("file_id", "delivery_seq", "anomaly"), ref)


def test_delivery_facts(spark, case):
    d, usable = case
    rows = []
    for _, fid, doc in usable:
        for seq, inn, team, ov, ball, dl in bf.positioned(doc):
            extras = bf.extras_of(dl)
            dis = bf.dismissals(dl)
            first = dis[0] if dis else (None, None, [])
            rows.append((fid, seq, inn, team, ov, ball, dl["batter"], dl["bowler"],
                         dl["non_striker"], dl["runs"]["batter"], dl["runs"]["total"], extras,
                         sum(v or 0 for v in extras.values()), bf.i(bf.g(dl, "runs", "extras")),
                         len(dis), first[0], first[1], first[2]))
    ref = pd.DataFrame(rows, columns=[
        "file_id", "delivery_seq", "innings_no", "team", "over_no", "ball_no", "batter", "bowler",
        "non_striker", "runs_batter", "runs_total", "extras", "extras_sum", "extras_reported",
        "wicket_count", "kind", "player_out", "fielders"])
    _cmp(queries.delivery_facts(spark, d), ref)


def test_match_deliveries_lookup(spark, data_root):
    from compare import duckdb_result
    d = f"{data_root}/odd"
    got = queries.match_deliveries_lookup(spark, d)
    first = duckdb_result(d, "SELECT min(source_file) AS f FROM delivery_rows").f[0]
    ref = duckdb_result(d, f"SELECT * FROM delivery_rows WHERE source_file = '{first}'")
    assert diff(got.toPandas(), ref) == []
    assert queries.match_deliveries_lookup(spark, d, "no such file.csv").count() == 0


def test_export_round_trip_of_odd_values(spark):
    """Made-up rows whose text holds a line break, a comma, quotes, padding,
    '' and NULL come back field for field ('' for NULL)."""
    from matchlake.session import fresh_dir
    from matchlake.sources import writers
    odd = ["line\nbreak", 'The "Old Mill" Ground, Dorvale', "", None, "  padded  ", "-"]
    rows = []
    for fid in (1, 2):
        for seq in range(1, 5):
            rows.append((fid, seq, *[odd[(i + seq + fid) % len(odd)] for i in range(28)]))
    schema = "file_id long, delivery_seq int, " + ", ".join(f"`{c}` string" for c in FULL_LAYOUT)
    df = spark.createDataFrame(rows, schema)
    path = fresh_dir(spark, "odd_export")
    writers.export_csv_per_key(df, path, "file_id", "delivery_seq")
    back = queries.read_match_csvs(spark, path).orderBy("file_id", "line_no").collect()
    expected = sorted((fid, seq + 1, *["" if v is None else v for v in vals])
                      for fid, seq, *vals in rows)
    assert [tuple(r) for r in back] == expected


def test_new_exports_are_single_files_and_later_ones_replace_them(spark, tmp_path):
    """Made-up deliveries; the second export repeats one match and adds another."""
    from matchlake.sources import writers

    def export(rows):
        df = spark.createDataFrame(rows, "file_id long, delivery_seq int, batter string, runs int")
        writers.export_csv_per_key(df, str(tmp_path / "csv"), "file_id", "delivery_seq")
        return {f.parent.name: f.read_text() for f in (tmp_path / "csv").glob("file_id=*/*.csv")}

    assert export([(1, 2, "b", None), (1, 1, 'a "x", é', 4), (2, 1, None, 0)]) == {
        "file_id=1": 'batter,runs\n"a ""x"", é",4\nb,\n', "file_id=2": "batter,runs\n,0\n"}
    assert all(len(list(f.iterdir())) == 1 for f in (tmp_path / "csv").glob("file_id=*"))
    assert export([(2, 1, "c", 6), (3, 1, "d", 1), (None, 1, "e", 2)]) == {
        "file_id=1": 'batter,runs\n"a ""x"", é",4\nb,\n', "file_id=2": "batter,runs\nc,6\n",
        "file_id=3": "batter,runs\nd,1\n", "file_id=__HIVE_DEFAULT_PARTITION__": "batter,runs\ne,2\n"}


def test_documents_are_not_moved_to_join_short_rows(spark, capsys):
    """Made-up matches, one of which landed three times, twice at once."""
    from datetime import datetime

    from matchlake.operators import flatten
    from matchlake.sources import landing

    text = ('{"info": {"city": "%s"}, "innings": [{"team": "A", "overs": [{"over": 0, "deliveries": ['
            '{"batter": "b", "bowler": "c", "non_striker": "d", "runs": {"batter": 1, "total": 1}}]}]}]}')
    landed = spark.createDataFrame(
        [(f"{k}.json", datetime(2024, 1, day), 9, text % city)
         for k, day, city in [(1, 1, "X"), (2, 1, "Y"), (2, 2, "Q"), (2, 2, "Z"), (3, 1, "V")]],
        "file_name string, modified_at timestamp, size_bytes long, content string")
    filled = spark.createDataFrame([(f"{k}.json", k, f"city {k}") for k in (1, 2, 3)],
                                   "file_name string, match_number int, city string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        docs = landing.usable_documents(landed)
        rows = flatten.deliveries_full(docs, filled)
        rows.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {r.file_id: r.city for r in rows.collect()} == {k: f"city {k}" for k in (1, 2, 3)}
        assert {r.file_id: r.doc.info.city for r in docs.collect()} == {1: "X", 2: "Z", 3: "V"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
