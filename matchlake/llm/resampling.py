"""Draw the documents that look most like a target corpus.

Every document gets a weight, the mean log ratio of how often its words and
word pairs occur in the target and in all documents, counted in hash buckets.
Gumbel noise, fixed by each document's id, turns the greatest weights into a
random draw without replacement in which likely documents come up more often.

Texts are read a batch at a time: one pass of one pattern over the joined
texts finds all words, and runs that cross from one text into the next are
told by the texts' offsets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import pieces, text_bytes
from matchlake.operators.ranking import global_positions
from matchlake.session import checkpointed

#: Words are runs of letters, digits and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
SENTINEL = b"\0"
#: Bytes that one pass of the pattern covers, so that memory does not grow
#: with the longest text.
STRETCH = 1 << 21


class Features(NamedTuple):
    """Features of consecutive texts: the text each belongs to, its number of
    words and its bucket."""

    text: np.ndarray
    words: np.ndarray
    bucket: np.ndarray


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[Features]:
    """All runs of 1 to ``longest`` words of each text, in parts. A null text
    has none."""
    data, offsets = text_bytes(texts)
    data = data.tobytes()
    joined = SENTINEL.join(data[a:b] for a, b in zip(offsets[:-1], offsets[1:])).lower()
    starts = offsets[:-1] + np.arange(len(texts))  # one sentinel before each further text
    at, held = 0, []
    while at < len(joined):
        gap = GAP.search(joined, min(at + STRETCH, len(joined)))
        end = gap.start() if gap else len(joined)
        found = held + [(m.start(), m[0]) for m in WORD.finditer(joined, at, end)]
        text = np.searchsorted(starts, [start for start, _ in found], "right") - 1
        words = [word for _, word in found]
        codes = [crc32(word) for word in words]
        for size in range(1, longest + 1):
            if size > 1:  # a checksum goes on from that of the words before
                codes = list(map(crc32, words[size - 1:], map(crc32, repeat(b" "), codes)))
            new = np.arange(len(codes)) + size > len(held)  # runs not counted before
            new &= text[:len(codes)] == text[size - 1:]
            yield Features(text[:len(codes)][new], np.full(new.sum(), size),
                           np.array(codes, np.int64)[new] % buckets)
        held, at = found[max(0, len(found) - longest + 1):], end


def _counted(batches: Iterator[pa.RecordBatch], longest: int,
             buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in pieces(batches, "text"):
        for part in features(batch.column("text"), longest, buckets):
            total += np.bincount(part.bucket, minlength=buckets)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket. Tasks
    add up their own texts; ``buckets`` numbers come to the driver."""
    counts = (texts.select("text").mapInArrow(
        partial(_counted, longest=longest, buckets=buckets), "bucket long, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and
    of the corpus, one feature added to every bucket."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(b) + 1) * (s + buckets)
                                                / ((float(a) + 1) * (t + buckets))))
                     for a, b in zip(corpus, target)], np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], longest: int,
             gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows = batch.num_rows
        count, words, total = (np.zeros(rows, np.int64) for _ in range(3))
        for part in features(batch.column("text"), longest, len(gains)):
            count += np.bincount(part.text, minlength=rows)
            words += np.bincount(part.text[part.words == 1], minlength=rows)
            np.add.at(total, part.text, gains[part.bucket])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(words), pa.array(count),
            pa.array(total // np.maximum(count, 1)),
        ], ["doc_id", "n_words", "n_features", "weight"])


def resample_towards(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
                     longest: int = 2, buckets: int = 10_000, min_words: int = 20) -> DataFrame:
    """Draw ``percent`` percent of the ``documents`` (doc_id, text) that have
    ``min_words`` words, preferring those that resemble ``target`` (text).

    Returns each document's doc_id, n_features (its runs of up to ``longest``
    words), weight, score (weight and noise) and rank among those drawn, null
    for all others. Equal scores go by doc_id. A null text or one without words
    has no features and the weight 0. A row without doc_id has a weight but no
    score and is never drawn; rows that share a doc_id are drawn one by one.
    Without target texts all weights fall as words get more frequent. Other
    columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    gains = bucket_gains(bucket_counts(docs, longest, buckets),
                         bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = checkpointed(docs.mapInArrow(
        partial(_weighed, longest=longest, gains=gains),
        f"doc_id {id_type}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))

    may = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    draws = scored.where(may).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    order = [F.col("score").desc(), F.col("doc_id"), F.col("n_features")]
    ranked = global_positions(scored.where(may), order, "rank")
    return (ranked.select(*columns, F.when(F.col("rank") <= draws, F.col("rank")).cast("long")
                          .alias("rank"))
            .unionByName(scored.where(~may).select(*columns, F.lit(None).cast("long").alias("rank"))))
