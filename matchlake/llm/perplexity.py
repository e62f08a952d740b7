"""A quality classifier by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model. Its counts are
grouped and joined by Spark, divided by their words; what results is one number
for each sequence and context. Documents are kept if their perplexity is no
higher than nearly all trusted documents of their language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import mixed, pieces, split_words
from matchlake.session import checkpointed

#: Trusted documents that the model learns from; it bounds the model's size.
TRUSTED_DOCUMENTS = 3_000
#: One in so many trusted documents is never learned, but sets the limits.
APART = 5
QUANTILE = 0.998
#: The share of a language's trusted documents that a few of them can tell.
USUAL = 0.9
START, END = np.uint64(1), np.uint64(2)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word codes with two starts before and an end after each text, and each
    text's first start."""
    words = split_words(texts, lower=True)
    code = np.insert(words.code, np.repeat(words.first[:-1], 2), START)
    ends = words.first[1:] + 2 * np.arange(1, len(words.first))
    return np.insert(code, ends, END), words.first + 3 * np.arange(len(words.first))


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        code, first = _tokens(batch.column("text"))
        last = np.delete(np.arange(len(code)), np.concatenate([first[:-1], first[:-1] + 1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(code[last - back].view(np.int64)) for back in (2, 1, 0)], ["u", "v", "w"])


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for sequences seen once, twice and more often."""
    n = counts.agg(*(F.sum((F.col("c") == k).cast("long")) for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (x or 0 for x in n)
    if not (n1 and n2 and n3):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)]


def _order(counts: DataFrame, context: list[str], names: list[str]) -> DataFrame:
    """(code, share, kept): the discounted share of each sequence within its
    context, and of each context the mass that it does not pass to shorter
    ones. A sequence can have both in two rows, one of them with 0."""
    discount = _discounts(counts)
    taken = reduce(lambda a, k: F.when(F.col("c") == k, discount[k - 1]).otherwise(a), (2, 1),
                   F.lit(discount[2]))
    sums = counts.groupBy(*context).agg(F.sum("c").alias("total"), F.sum(taken).alias("free"))
    if context:
        joined = counts.join(sums, context)
    else:
        joined = counts.withColumn("total", F.lit(sums.first()["total"]))
    zero = F.lit(0.0)
    return (joined.select(F.array(*names).alias("words"),
                          ((F.col("c") - taken) / F.col("total")).alias("share"), zero.alias("kept"))
            .unionByName(sums.select(F.array(*context).cast("array<long>").alias("words"),
                                     zero.alias("share"), (1 - F.col("free") / F.col("total")).alias("kept")))
            .mapInArrow(_coded, "code long, share float, kept float"))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words")
        size, first = words.value_lengths().to_numpy(), words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        flat = np.append(words.flatten().to_numpy().view(np.uint64), np.zeros(3, np.uint64))
        code = np.zeros(len(words), np.uint64)
        for k in range(3):
            code = np.where(size > k, mixed(code, flat[first + k]), code)
        yield pa.RecordBatch.from_arrays(
            [pa.array(code.view(np.int64)), *(batch.column(c).cast(pa.float32()) for c in ("share", "kept"))],
            ["code", "share", "kept"])


def sequence_code(*words: np.ndarray) -> np.ndarray:
    return reduce(mixed, words, np.zeros(len(words[0]), np.uint64))


class Model:
    """Shares and kept masses of all sequences, by their codes."""

    def __init__(self, rows: pa.Table, distinct: int):
        code = rows.column("code").to_numpy().view(np.uint64)
        order = np.argsort(code)
        code = code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        self.code = code[first]
        self.values = np.stack([np.add.reduceat(rows.column(c).to_numpy()[order], first)
                                for c in ("share", "kept")], axis=1)
        self.unknown = 1 / (1 + distinct)
        self.sieve: np.ndarray | None = None  # made where the model is used

    def find(self, code: np.ndarray) -> np.ndarray:
        """Share and kept mass of each sequence, 0 for those not seen."""
        if self.sieve is None:
            self.sieve = np.zeros(1 << 25, bool)
            self.sieve[self.code >> np.uint64(39)] = True
        out = np.zeros((len(code), 2), np.float32)
        maybe = np.flatnonzero(self.sieve[code >> np.uint64(39)])
        at = np.minimum(np.searchsorted(self.code, code[maybe]), len(self.code) - 1)
        same = self.code[at] == code[maybe]
        out[maybe[same]] = self.values[at[same]]
        return out

    def shares(self, code: np.ndarray) -> np.ndarray:
        """The probability of each token from the third on."""
        word, pair = self.find(sequence_code(code)), self.find(sequence_code(code[:-1], code[1:]))
        three = self.find(sequence_code(code[:-2], code[1:-1], code[2:]))[:, 0]
        free = 1 - self.find(np.zeros(1, np.uint64))[0, 1]
        one = word[2:, 0] + free * self.unknown
        two = pair[1:, 0] + (1 - word[1:-1, 1]) * one
        return three + (1 - pair[:-1, 1]) * two

    def log10(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log10 probability and its number of tokens."""
        code, first = _tokens(texts)
        log = np.log10(np.append(np.ones(2), self.shares(code)))
        log[np.concatenate([first[:-1], first[:-1] + 1])] = 0  # starts are given
        return np.add.reduceat(log, first[:-1]), np.diff(first) - 2


def train(texts: DataFrame) -> Model | None:
    """A model of ``texts`` (text), or None without any. The lower orders count
    in how many different contexts a word or pair occurs."""
    three = checkpointed(texts.mapInArrow(_trigrams, "u long, v long, w long")
                         .groupBy("u", "v", "w").agg(F.count(F.lit(1)).alias("c")))
    if three.isEmpty():
        return None
    two = checkpointed(three.groupBy("v", "w").agg(F.count(F.lit(1)).alias("c")))
    one = two.groupBy("w").agg(F.count(F.lit(1)).alias("c"))
    rows = (_order(three, ["u", "v"], ["u", "v", "w"]).unionByName(_order(two, ["v"], ["v", "w"]))
            .unionByName(_order(one, [], ["w"])))
    return Model(rows.toArrow(), one.count())


def judge_perplexity(documents: DataFrame, labels: DataFrame,
                     trusted: int = TRUSTED_DOCUMENTS, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, n_tokens, perplexity, limit, kept) for every row of
    ``documents`` (doc_id, text, lang).

    Of the documents labelled with quality 1, taken in the order of their hashed
    ids, up to ``trusted`` train the model. At least one in ``APART`` is left
    out; these set the limits. A language's limit lies above the perplexity that
    nine in ten of its own stay below, by as much (in logarithms) as ``quantile``
    of those of all languages keep within. So a few documents are enough to tell
    a language's limit. A language without any, or a missing one, has the
    ``quantile`` of all. Null and empty texts are an end alone and are judged like any other.
    With fewer than two trusted documents all are kept, and perplexity and limit
    are null.
    """
    docs = documents.select("doc_id", "text", "lang")
    kind = docs.schema["doc_id"].dataType.simpleString()
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
            .select("doc_id"))
    good = checkpointed(good.join(docs.select("doc_id"), "doc_id", "left_semi"))
    count = good.count()
    learned = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(min(trusted, count - -(-count // APART)))
    model = train(docs.join(learned, "doc_id").select("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            log, tokens = shared.value.log10(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(tokens),
                 pa.array(10 ** np.minimum(300, -log / tokens))],
                ["doc_id", "lang", "n_tokens", "perplexity"])

    if model is None:
        return docs.select("doc_id", "lang", F.lit(None).cast("long").alias("n_tokens"),
                           *(F.lit(None).cast("double").alias(c) for c in ("perplexity", "limit")),
                           F.lit(True).alias("kept"))
    scored = checkpointed(docs.mapInArrow(
        score, f"doc_id {kind}, lang string, n_tokens long, perplexity double"))
    log = F.log("perplexity").alias("log")
    apart = scored.join(good, "doc_id").join(learned, "doc_id", "left_anti").select("lang", log)
    at = lambda value, share: F.percentile_approx(value, share, 10_000)
    usual = checkpointed(apart.groupBy("lang").agg(at("log", USUAL).alias("usual")))
    beyond = apart.join(usual, "lang").agg(at(F.col("log") - F.col("usual"), quantile)).first()[0]
    overall = apart.agg(at("log", quantile)).first()[0]
    return (scored.join(usual, "lang", "left")
            .withColumn("limit", F.exp(F.coalesce(F.col("usual") + F.lit(beyond), F.lit(overall))))
            .withColumn("kept", F.col("perplexity") <= F.col("limit")).drop("usual"))
