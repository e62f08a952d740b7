"""Document jobs against plain-Python versions over the landed files."""

import datetime as dt

import pandas as pd
import pytest

import brute_force as bf
from compare import diff
from matchlake import queries
from matchlake.sources import landing, tables


@pytest.fixture(scope="module")
def landed(spark, sf001):
    pdf = tables.landings(spark, sf001).toPandas()
    rejected, usable = bf.classify(pdf)
    return rejected, usable


def _cmp(spark_df, ref: pd.DataFrame):
    got = spark_df.toPandas()
    ref = ref[list(got.columns)] if len(ref) else pd.DataFrame(columns=got.columns)
    assert diff(got, ref) == []


def test_rejected_match_files(spark, sf001, landed):
    _cmp(queries.rejected_match_files(spark, sf001), bf.rejected_frame(landed[0]))


def test_deliveries_full(spark, sf001, landed):
    _cmp(queries.deliveries_full(spark, sf001), bf.deliveries_full(landed[1]))


def test_innings_totals(spark, sf001, landed):
    _cmp(queries.innings_totals(spark, sf001), bf.innings_totals(landed[1]))


def test_running_score(spark, sf001, landed):
    _cmp(queries.running_score(spark, sf001), bf.running_score(landed[1]))


def test_partnerships(spark, sf001, landed):
    _cmp(queries.partnerships(spark, sf001), bf.partnerships(landed[1]))


def test_bowling_figures(spark, sf001, landed):
    _cmp(queries.bowling_figures(spark, sf001), bf.bowling_figures(landed[1]))


def test_match_headers_fill(spark, sf001, landed):
    fills = bf.fills(landed[1])
    ref = pd.DataFrame([(fid, v[0], v[1], v[2], v[3]) for fid, v in fills.items()],
                       columns=["file_id", "match_number", "match_number_filled", "city",
                                "city_filled"])
    got = queries.match_headers(spark, sf001).select(*ref.columns)
    _cmp(got, ref)


def test_each_document_is_parsed_once_per_plan(spark, sf001):
    """The usability filter must not carry its own copy of the parse."""
    from matchlake.sources import landing
    import contextlib
    import io

    docs = landing.usable_documents(tables.landings(spark, sf001))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        docs.explain()
    assert out.getvalue().count("from_json(") == 1


def test_text_after_a_document_is_not_json(spark):
    whole = '{"info": {"venue": "v"}, "innings": []}'
    texts = {1: whole, 2: whole + " trailing", 3: whole + whole, 4: f"{whole},{whole}", 5: f" {whole}\n"}
    landed = spark.createDataFrame(
        [(f"{k}.json", dt.datetime(2024, 1, 1), len(t), t) for k, t in texts.items()],
        "file_name string, modified_at timestamp, size_bytes long, content string")
    got = {r.file_name[0]: r.reason for r in landing.rejected_files(landed).collect()}
    assert got == {"1": "no_deliveries", "2": "bad_json", "3": "bad_json", "4": "bad_json", "5": "no_deliveries"}


def test_texts_are_read_once(spark, sf001):
    """Choosing versions scans the landed texts once."""
    plan = queries.innings_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.split("FileScan parquet")[1:] if "content:string" in part]
    assert len(scans) == 1 and plan.count("FileScan parquet") <= 2
