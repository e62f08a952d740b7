"""Field census and reconciliation against plain Python."""

import re
from collections import Counter

import brute_force as bf
from matchlake.plans import audit
from matchlake.sources import csv_text, tables


def walk(value, path=""):
    inner = (((f"{path}.{k}" if path else k), v) for k, v in value.items()) if isinstance(value, dict) else (
        (f"{path}[]", v) for v in value) if isinstance(value, list) else ()
    for own, v in inner:
        yield own, type(v).__name__
        yield from walk(v, own)


def test_fields_of_landed_documents(spark, sf001):
    import json

    landed = tables.landings(spark, sf001)
    names = {"dict": "object", "list": "array", "str": "string", "int": "number", "float": "number",
             "bool": "boolean", "NoneType": "null"}
    files, values = Counter(), Counter()
    for name, row in bf.chosen(landed.toPandas()).items():
        try:
            doc = json.loads(row.content) if name.endswith(".json") else None
        except ValueError:
            doc = None
        own = Counter((p, names[t]) for p, t in walk(doc)) if isinstance(doc, dict) else Counter()
        values += own
        files += Counter(own.keys())
    got = audit.document_field_census(landed).collect()
    assert {(r.path, r.type): (r.files, r.occurrences) for r in got} == {
        k: (files[k], values[k]) for k in files}


def test_odd_documents():
    assert audit.fields_of('{"a": 1, "a": null, "b c": [[1], {"": true}]}') == {
        ("a", "null"): 1, ("b c", "array"): 1, ("b c[]", "array"): 1, ("b c[][]", "number"): 1,
        ("b c[]", "object"): 1, ("b c[].", "boolean"): 1}
    for text in ("", "[1]", "{", "{} {}", '{"a": NaN}', "[" * 100_000):
        assert audit.fields_of(text) == {}
    assert audit.fields_of('{"a": 1' + "0" * 5000 + "}") == {("a", "number"): 1}


def test_reconciliation(spark, sf001):
    landed, lines = tables.landings(spark, sf001), tables.csv_lines(spark, sf001)
    rows = tables.delivery_rows(spark, sf001)
    stem = lambda name: re.sub(r"\.(json|csv)\Z", "", name)
    counts = {}
    add = lambda name, place, n: counts.setdefault(stem(name), [0] * 6).__setitem__(
        place, counts[stem(name)][place] + n)
    for name, _, doc in bf.classify(landed.toPandas())[1]:
        for *_, ball in bf.positioned(doc):
            add(name, 0, 1)
            add(name, 4, ball["runs"]["total"])
    for r in lines.select("file_name", "line_no").collect():
        add(r.file_name, 1, int(r.line_no > 1))
    for r in csv_text.load_combined_data(lines).select("source_file").collect():
        add(r.source_file, 2, 1)
    for r in rows.select("source_file", "runs_total").collect():
        add(r.source_file, 3, 1)
        add(r.source_file, 5, int(r.runs_total) if re.fullmatch("[0-9]+", r.runs_total) else 0)
    got = audit.match_reconciliation(landed, lines, rows).collect()
    assert {r.stem: list(r)[1:7] for r in got} == counts and len(got) == len(counts)
    for r in got:
        assert r.complete == (len(set(counts[r.stem][:4])) == 1 and r.document_runs == r.stored_runs)
