"""Reports on the data's way: what landed documents hold, and what becomes of
each match between its document and the combined table."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import number_or_zero
from matchlake.sources import csv_text, landing

COUNTS = ["document_deliveries", "exported_lines", "loadable_lines", "stored_deliveries",
          "document_runs", "stored_runs"]


def match_reconciliation(landings: DataFrame, lines: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per match found in the ``landings``, in the ``lines`` of the CSV
    exports or in the combined table's ``rows``: its deliveries and runs at each
    stage, 0 where it is missing, and whether all agree (``complete``).

    Each stage is added up by itself and the sums are put together by the file
    name's stem, so no stage is joined with another.
    """
    docs = landing.usable_documents(landings)
    runs = F.aggregate("flat", F.lit(0).cast("long"), lambda total, x: total + x["d"]["runs"]["total"])
    loadable = csv_text.classified_lines(lines).where("reason IS NULL")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def stage(frame: DataFrame, name: str, **counts) -> DataFrame:
        stem = F.regexp_replace(name, r"\.(json|csv)\z", "")
        return (frame.select(stem.alias("stem"), *[counts.get(c, none).alias(c) for c in COUNTS])
                .groupBy("stem").agg(*[F.sum(c).alias(c) for c in COUNTS]))

    stages = (stage(docs, "file_name", document_deliveries=F.col("n_deliveries").cast("long"),
                    document_runs=runs)
              .unionByName(stage(lines, "file_name", exported_lines=(F.col("line_no") > 1).cast("long")))
              .unionByName(stage(loadable, "file_name", loadable_lines=one))
              .unionByName(stage(rows, "source_file", stored_deliveries=one,
                                 stored_runs=number_or_zero("runs_total"))))
    found = stages.groupBy("stem").agg(*[F.sum(c).alias(c) for c in COUNTS])
    same = [F.col(c) == F.col("document_deliveries") for c in COUNTS[1:4]]
    return found.withColumn("complete", same[0] & same[1] & same[2]
                            & (F.col("document_runs") == F.col("stored_runs")))


def _kind(value: object) -> str:
    if value is None:
        return "null"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "number")


def fields_of(content: str) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs below the root of a JSON object; none
    if the text is something else."""
    found: Counter[tuple[str, str]] = Counter()
    try:
        root = json.loads(content, parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return found
    waiting = [("", root)] if isinstance(root, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for own, v in inner:
            found[own, _kind(v)] += 1
            if isinstance(v, (dict, list)):
                waiting.append((own, v))
    return found


def _no_number(text: str) -> None:
    raise ValueError(text)


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            found = fields_of(content.as_py())
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array([path for path, _ in found]), pa.array([kind for _, kind in found]),
                    pa.array(found.values(), pa.int64())], ["path", "type", "n"])


def document_field_census(landings: DataFrame) -> DataFrame:
    """Every field of the latest landed documents by path and type, with the
    number of files that have it and of its values. Usable or not, all texts
    count that are one JSON object."""
    texts = landing.chosen_versions(landings.where(landing.is_match_file("file_name")))
    return (texts.select("content").where("content IS NOT NULL")
            .mapInArrow(_fields, "path string, type string, n long")
            .groupBy("path", "type").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences")))
