"""Clean a corpus and pack it into training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return documents. ``data_dir`` holds the
tables ``labels`` and ``benchmark`` that steps learn from or compare with.

Texts that are null, empty or short go with the first step. Of repeated rows
one stays; rows without doc_id are never taken for copies. Empty tables give no
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.near_duplicates import drop_near_duplicates
from matchlake.llm.packing import pack_documents
from matchlake.llm.quality import keep_good_documents
from matchlake.llm.queries import table
from matchlake.llm.secret_scan import redact
from matchlake.session import fresh_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return keep_good_documents(docs, table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets blotted out."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences that hold all documents."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents. Each stage's result is written to
    the shared folder and read back for the next one."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
