"""Quality rules: learned threshold rules that reject poor documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.decision_list import Rule, learn, verdict
from matchlake.llm.text_statistics import text_statistics
from matchlake.session import checkpointed

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: The numbers that rules may test, from the counts of a text.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "words": "n_words",
}


def base_failed() -> Column:
    """Too short, or mostly made of repeated windows."""
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def _measured(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.inline(F.array(text_statistics(F.col("text")))))


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: F.expr(f"double(coalesce({rule.replace('/', '/ nullif(')}"
                                            f"{', 0)' if '/' in rule else ''}, 0))")
                               for name, rule in FEATURES.items()})


def learn_quality_rules(counts: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that find documents labelled with quality 0 among those that
    pass the base rules. Several labels of a document count as its lowest."""
    labels = (labels.where("quality IN (0, 1)").groupBy("doc_id")
              .agg((1 - F.min("quality")).alias("positive")))
    labelled = _with_features(counts.where(~base_failed()).join(labels, "doc_id"))
    return learn(labelled, list(FEATURES))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, the counts of ``text_statistics``, base_failed,
    ``rule`` (the number of the first learned rule that rejects it, else 0)
    and kept.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged one by one. Only doc_id and text are read. Without labels of
    both kinds the base rules alone decide.
    """
    counts = checkpointed(_measured(documents))
    rules = learn_quality_rules(counts, labels)
    return (_with_features(counts).withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)).drop(*FEATURES))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge_quality`` keeps, unchanged. Rules
    are learned from the labelled documents and applied where each text is.

    Null, empty and short texts fail the base rules and go. Every row is judged
    by its text alone, so repeated rows and rows without doc_id share the fate
    of their text. Other columns are carried along, whatever their names."""
    labelled = documents.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    rules = learn_quality_rules(checkpointed(_measured(labelled)), labels)
    # A generator's output: filters on it do not compute the counts again.
    judged = _with_features(documents.select(
        F.struct(*documents.columns).alias("_row"), F.inline(F.array(text_statistics(F.col("text"))))))
    return judged.where(~base_failed() & (verdict(rules) == 0)).select("_row.*")
