"""CSV line jobs against Python's csv module on small hand-built files.

The files are made up for the test: a clean full-layout file, a file with
quoted commas and doubled quotes, cut-short and over-long lines, an
over-wide season, a reported-layout and a basic-layout file, and a file
whose header line is missing.
"""

import csv
import re

import pandas as pd
import pytest

from compare import diff
from matchlake.schemas import BASIC_LAYOUT, FULL_LAYOUT, REPORTED_LAYOUT
from matchlake.sources import csv_text


def _quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v


def _line(values) -> str:
    return ",".join(_quote(v) for v in values)


def _row(layout, **over):
    base = {c: str(i) for i, c in enumerate(layout)}
    base.update(season="2019/20", venue="Harbour Park Oval, Eastport", kind="-", player_out="-")
    base.update(over)
    return [base[c] for c in layout]


def _files():
    full_hdr = _line(FULL_LAYOUT)
    files = {
        "1.csv": [full_hdr, _line(_row(FULL_LAYOUT)), _line(_row(FULL_LAYOUT, batter="A B"))],
        "2.csv": [full_hdr,
                  _line(_row(FULL_LAYOUT, venue='The "Old Mill" Ground, Dorvale')),
                  _line(_row(FULL_LAYOUT))[:40],                    # cut short
                  _line(_row(FULL_LAYOUT)) + ",x,y",                # two extra fields
                  _line(_row(FULL_LAYOUT, season="2019/20 (late)")),  # season over 10
                  _line(_row(FULL_LAYOUT, city="c" * 256)),         # field over 255
                  _line(_row(FULL_LAYOUT, umpires="", winner=" padded "))],
        "3.csv": [_line(REPORTED_LAYOUT), _line(_row(REPORTED_LAYOUT)),
                  _line(_row(REPORTED_LAYOUT))[:30]],
        "4.csv": [_line(BASIC_LAYOUT), _line(_row(BASIC_LAYOUT)), _line(_row(BASIC_LAYOUT))],
    }
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    # A file whose header line is missing: its data lines start at line 2.
    rows.append(("5.csv", 2, _line(_row(FULL_LAYOUT))))
    return rows


def _fields(text: str) -> list[str]:
    return [""] if text == "" else next(csv.reader([text]))


def _expected(rows):
    headers = {f: _fields(t) for f, n, t in rows if n == 1}
    accepted, rejected, by_name = [], [], []
    for f, n, t in rows:
        if n == 1:
            continue
        fields, hdr = _fields(t), headers.get(f)
        if hdr != FULL_LAYOUT:
            rejected.append((f, n, t, "layout"))
        elif len(fields) != len(FULL_LAYOUT):
            rejected.append((f, n, t, "width"))
        elif any(len(v) > (10 if c == "season" else 255) for c, v in zip(FULL_LAYOUT, fields)):
            rejected.append((f, n, t, "too_long"))
        else:
            accepted.append((f, n, *fields))
        if hdr is not None and len(fields) == len(hdr):
            layout = {tuple(FULL_LAYOUT): "full", tuple(REPORTED_LAYOUT): "reported",
                      tuple(BASIC_LAYOUT): "basic"}.get(tuple(hdr), "other")
            named = dict(zip(hdr, fields))
            by_name.append((f, n, layout, *[named.get(c) for c in FULL_LAYOUT]))
    return (pd.DataFrame(accepted, columns=["source_file", "line_no", *FULL_LAYOUT]),
            pd.DataFrame(rejected, columns=["file_name", "line_no", "line", "reason"]),
            pd.DataFrame(by_name, columns=["source_file", "line_no", "layout", *FULL_LAYOUT]))


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(_files(), "file_name string, line_no int, line string")


def test_load_combined_data(lines):
    assert diff(csv_text.load_combined_data(lines).toPandas(), _expected(_files())[0]) == []


def test_combined_data_rejects(lines):
    assert diff(csv_text.combined_data_rejects(lines).toPandas(), _expected(_files())[1]) == []


def test_every_data_line_accepted_or_rejected(lines):
    data = lines.where("line_no > 1").count()
    assert (csv_text.load_combined_data(lines).count()
            + csv_text.combined_data_rejects(lines).count()) == data


def test_combined_by_name(lines):
    assert diff(csv_text.combined_by_name(lines).toPandas(), _expected(_files())[2]) == []


def test_split_fields_quoting(spark):
    texts = ['a,"b,c",d', '"x ""y"" z",,', ' lead , trail ', '']
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(csv_text.split_fields("line")).collect()]
    assert got == [_fields(t) for t in texts]


def test_csv_file_census(lines):
    rows = _files()
    accepted, rejected, by_name = _expected(rows)
    headers = {f: _fields(t) for f, n, t in rows if n == 1}
    layouts = {tuple(FULL_LAYOUT): "full", tuple(REPORTED_LAYOUT): "reported",
               tuple(BASIC_LAYOUT): "basic"}
    census = []
    for f in sorted({r[0] for r in rows}):
        hdr = headers.get(f)
        seasons = None
        if hdr is not None and "season" in hdr:
            seasons = by_name[by_name.source_file == f].season.nunique()
        census.append((f, layouts.get(tuple(hdr or ()), "other"),
                       sum(1 for r in rows if r[0] == f and r[1] > 1),
                       int((accepted.source_file == f).sum()),
                       int(((rejected.file_name == f) & (rejected.reason == "width")).sum()),
                       int(((rejected.file_name == f) & (rejected.reason == "too_long")).sum()),
                       seasons))
    ref = pd.DataFrame(census, columns=["file_name", "layout", "data_lines", "accepted",
                                        "rejected_width", "rejected_long", "seasons"])
    assert diff(csv_text.csv_file_census(lines).toPandas(), ref) == []


def test_very_long_quoted_fields(spark):
    """A field of 100,000 characters is read, refused as too long, and survives
    splitting a whole text into records."""
    long = "x" * 50_000 + '""' + "\n" + "y" * 50_000
    header = ",".join(FULL_LAYOUT)
    line = ",".join(f'"{long}"' if c == "venue" else "1" for c in FULL_LAYOUT)
    lines = spark.createDataFrame([("1.csv", 1, header), ("1.csv", 2, line)],
                                  "file_name string, line_no int, line string")
    assert [r.reason for r in csv_text.combined_data_rejects(lines).collect()] == ["too_long"]
    text = spark.createDataFrame([(f"{header}\n{line}\n",)], "text string")
    assert text.select(csv_text.split_records("text")).first()[0] == [header, line]


def test_census_shuffles_counts_not_lines(spark, capsys):
    lines = spark.createDataFrame([("1.csv", 1, ",".join(FULL_LAYOUT)), ("1.csv", 2, "1,2")],
                                  "file_name string, line_no int, line string")
    csv_text.csv_file_census(lines).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\n", capsys.readouterr().out)
    assert moved and not any("fields#" in columns or "line#" in columns for columns in moved)
