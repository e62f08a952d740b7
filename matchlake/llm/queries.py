"""Corpus jobs over stored tables. Each takes (spark, data_dir), where
``data_dir`` holds ``documents`` and the other tables as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import near_duplicates as near
from matchlake.llm.decontamination import find_benchmark_items
from matchlake.llm.language_model import score_texts
from matchlake.llm.main_text import extract_main_text
from matchlake.llm.packing import pack_documents
from matchlake.llm.passages import remove_repeated_passages
from matchlake.llm.perplexity import judge_perplexity
from matchlake.llm.prefix_trie import build_trie, member_digests
from matchlake.llm.quality import judge_quality
from matchlake.llm.resampling import resample_towards
from matchlake.llm.secret_scan import listed, with_secrets
from matchlake.llm.simhash import group_fingerprints
from matchlake.llm.toxicity import score_toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """Which of ``divisor`` fixed parts of the corpus a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that
    also occur elsewhere."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by 80 percent."""
    return near.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether the learned quality rules keep it."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind."""
    found = with_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of four permitted lengths."""
    return pack_documents(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with small edits or without."""
    return find_benchmark_items(table(spark, data_dir, "documents"),
                                table(spark, data_dir, "benchmark"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it
    is within its language's limit."""
    return judge_perplexity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    return score_toxicity(docs, table(spark, data_dir, "labels"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "flagged")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out."""
    held_out = F.coalesce(id_remainder(10) == 0, F.lit(False))
    scored = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark."""
    return resample_towards(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    found = group_fingerprints(table(spark, data_dir, "documents"), shingle_words=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All openings that conversations have in common as a tree, with a digest
    of the conversations that end at each node."""
    trie = build_trie(turns, conversations)
    return trie.nodes.join(member_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
