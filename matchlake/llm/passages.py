"""Remove passages that occur more than once anywhere in a corpus.

A window of ``window`` words is repeated if its word sequence starts at any
other place of the corpus. All words under repeated windows are removed.

Equal windows share their anchor, the smallest hash among their six-word
sequences. Runs of windows with one anchor travel as narrow rows; only
anchors seen twice can hold a repeated window. The distinct runs of those
anchors are divided into shards by anchor, and each shard is indexed and
searched by itself (``fm_index``), so the work grows with the text and not
with the pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.fm_index import FmIndex, repeated_windows
from matchlake.llm.words import Words, grams, mixed, pieces, row_of, split_words
from matchlake.session import checkpointed

ANCHOR_WORDS = 6
#: Words of one index; a shard is cut into indexes between anchors.
INDEX_WORDS = 1 << 19
#: An anchor whose runs have more words than this is not indexed as one piece:
#: its windows are counted by their hashes instead, which spreads it over the
#: cluster.
CROWDED_WORDS = 4 * INDEX_WORDS
_POWER = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def _range_codes(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of words, from running sums of a polynomial."""
    powers = np.full(len(code) + 1, _POWER)
    powers[0] = 1
    inverse = np.full(len(code) + 1, _INVERSE)
    inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code * powers[:-1])])
    return mixed((sums[end] - sums[start]) * inverse[start], (end - start).astype(np.uint64))


def _anchors(words: Words, sequences: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, and whether the window lies within one text."""
    span = window - ANCHOR_WORDS + 1
    least, width = sequences, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    ends = words.first[1:][row_of(words)[:len(least)]]
    return least, np.arange(len(least)) + window <= ends


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = split_words(batch.column("text"))
        if len(words.code) < window:
            continue
        sequences = grams(words.code, ANCHOR_WORDS)
        anchor, valid = _anchors(words, sequences, window)
        edge = np.flatnonzero(np.concatenate(
            [[True], (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])]))
        length = np.diff(np.append(edge, len(anchor)))
        edge, length = edge[valid[edge]], length[valid[edge]]
        row = np.searchsorted(words.first, edge, "right") - 1
        # An anchor that moves within its run may repeat windows there.
        inner = np.arange(window - ANCHOR_WORDS + 1)
        first, last = (at + (sequences[at[:, None] + inner] == anchor[edge][:, None]).argmax(1)
                       for at in (edge, edge + length - 1))
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor[edge].view(np.int64)),
            pa.array(_range_codes(words.code, edge, edge + length + window - 1).view(np.int64)),
            batch.column("doc_id").take(pa.array(row)),
            pa.array((edge - words.first[row]).astype(np.int32)),
            pa.array(length.astype(np.int32)),
            pa.array(1 + (first != last).astype(np.int32)),
        ], ["anchor", "run", "doc_id", "start", "windows", "places"])


def _fetched(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the runs listed beside each text, as 32-bit codes."""
    listed = (b.filter(b.column("runs").is_valid()) for b in batches)
    for batch in pieces(listed, "text"):
        words = split_words(batch.column("text"))
        runs = batch.column("runs")
        row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(False))
        runs = runs.flatten()
        start = words.first[row] + runs.field("start").to_numpy(False)
        end = start + runs.field("windows").to_numpy(False) + window - 1
        fits = end <= words.first[row + 1]  # not so if another row has the same doc_id
        start, end, runs = start[fits], end[fits], runs.filter(pa.array(fits))
        size = end - start
        offsets = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        codes = (words.code[place] >> np.uint64(32)).astype("<u4")
        yield pa.RecordBatch.from_arrays([
            runs.field("anchor"), runs.field("run"), runs.field("copies"),
            pa.Array.from_buffers(pa.binary(), len(runs), [
                None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(codes)]),
        ], ["anchor", "run", "copies", "words"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, cut between anchors into tables of about
    INDEX_WORDS words."""
    held, size, last = [], 0, None
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        words = np.cumsum(pc.binary_length(batch.column("words")).to_numpy(False) // 4)
        at = 0
        for edge in np.flatnonzero(np.append(last != anchor[:1], np.diff(anchor) != 0)):
            if size + (words[edge - 1] if edge else 0) - (words[at - 1] if at else 0) >= INDEX_WORDS:
                held.append(batch.slice(at, edge - at))
                yield pa.Table.from_batches(held)
                held, size, at = [], 0, int(edge)
        held.append(batch.slice(at))
        size += words[-1] - (words[at - 1] if at else 0)
        last = anchor[-1]
    if held:
        yield pa.Table.from_batches(held)


def _searched(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The repeated windows of every run. A run with copies is repeated as a
    whole; the others are searched for in their shard's index."""
    for shard in _shards(b for b in batches if b.num_rows):
        size = pc.binary_length(shard.column("words")).to_numpy() // 4
        copies = shard.column("copies").to_numpy()
        codes = np.frombuffer(b"".join(shard.column("words").to_pylist()), "<u4")
        ends = np.cumsum(size)
        symbols = np.unique(codes, return_inverse=True)[1] + 1
        text = np.insert(symbols, ends, 0)  # a 0 after each run
        end = ends + np.arange(len(ends))
        start = end - size
        alone = np.flatnonzero(copies == 1)
        depth = 64 if window <= 64 else window
        run, low, high = repeated_windows(text, start[alone], end[alone], window,
                                          FmIndex(text, depth), depth)
        whole = np.flatnonzero(copies > 1)
        run = np.concatenate([whole, alone[run]])
        yield pa.RecordBatch.from_arrays([
            shard.column("anchor").combine_chunks().take(pa.array(run)),
            shard.column("run").combine_chunks().take(pa.array(run)),
            pa.array(np.concatenate([np.zeros(len(whole)), low]).astype(np.int32)),
            pa.array(np.concatenate([size[whole] - window + 1, high]).astype(np.int32)),
        ], ["anchor", "run", "low", "high"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A row for each window of the given runs, with a hash of its words. Equal
    windows in a row, as in a text that repeats one word, are one row."""
    for batch in batches:
        for row in range(batch.num_rows):
            codes = np.frombuffer(batch.column("words")[row].as_py(), "<u4").astype(np.uint64)
            seen = grams(mixed(codes), window).view(np.int64)
            low = np.flatnonzero(np.append(True, seen[1:] != seen[:-1])).astype(np.int32)
            high = np.append(low[1:], len(seen)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(batch.column("anchor")[row], len(low)),
                pa.repeat(batch.column("run")[row], len(low)),
                pa.array(low), pa.array(high), pa.array(seen[low]),
                pa.array((high - low) * np.int64(batch.column("copies")[row].as_py())),
            ], ["anchor", "run", "low", "high", "code", "copies"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its listed ranges."""
    for batch in pieces(batches, "text"):
        spans = batch.column("spans")
        total, removed, kept = [], [], []
        for text, found in zip(batch.column("text"), spans):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            total.append(len(words))
            if found.is_valid:
                span = found.values
                change = np.zeros(len(words) + 1, np.int64)
                for field, by in (("start", 1), ("end", -1)):
                    at = np.minimum(span.field(field).to_numpy(False), len(words))
                    change += by * np.bincount(at, minlength=len(words) + 1)
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(kept, pa.binary()).cast(pa.string()),
        ], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """``documents`` (doc_id, text) without the words of repeated windows:
    doc_id, n_words, n_removed and the kept words as ``text``, joined by one
    space.

    A null or empty text has no words and keeps none; texts shorter than the
    window are kept whole. A row without doc_id counts as a place where a
    window occurs but is itself kept whole. Rows that share a doc_id are taken
    as copies of one document, so all their windows are repeated. Other
    columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.mapInArrow(
        partial(_runs, window=window),
        f"anchor long, run long, doc_id {id_type}, start int, windows int, places int")
    often = (runs.groupBy("anchor").agg(
        F.sum("places").alias("places_there"),
        F.sum(F.col("windows") + (window - 1)).alias("words_there"))
        .where("places_there > 1").drop("places_there"))
    runs = checkpointed(runs.drop("places").join(often, "anchor"))

    distinct = runs.groupBy("anchor", "run").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "start", "windows")).alias("at"),
        F.count(F.lit(1)).alias("copies"), F.max("words_there").alias("words_there"))
    # Copies are indexed once, so only distinct runs make an anchor crowded.
    own_words = F.sum(F.col("at.windows") + (window - 1))
    crowded_anchors = checkpointed(
        distinct.where(F.col("words_there") > CROWDED_WORDS).groupBy("anchor")
        .agg(own_words.alias("words")).where(F.col("words") > CROWDED_WORDS).select("anchor"))
    any_crowded = not crowded_anchors.isEmpty()

    # Rows without doc_id go by their texts' digests where runs are fetched.
    unnamed = docs.where(F.col("doc_id").isNull() & F.col("text").isNotNull()).select(
        F.sha2("text", 256).alias("doc_id"), "text")
    any_unnamed = not unnamed.isEmpty()

    def with_words(which: DataFrame) -> DataFrame:
        named = fetched(docs, which.where(F.col("at.doc_id").isNotNull()) if any_unnamed else which)
        if not any_unnamed:
            return named
        places = unnamed.mapInArrow(
            partial(_runs, window=window),
            "anchor long, run long, doc_id string, start int, windows int, places int")
        places = places.groupBy("anchor", "run").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"))
        others = which.where(F.col("at.doc_id").isNull()).drop("at").join(places, ["anchor", "run"])
        return named.unionByName(fetched(unnamed, others))

    def fetched(docs: DataFrame, which: DataFrame) -> DataFrame:
        wanted = which.groupBy("at.doc_id").agg(F.collect_list(
            F.struct("anchor", "run", "at.start", "at.windows", "copies")).alias("runs"))
        # An outer join like the last one below, so that both read one shuffle
        # of the texts; only the wanted ones go on to Python.
        return (docs.join(wanted, "doc_id", "left").select(
            F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs").mapInArrow(
            partial(_fetched, window=window), "anchor long, run long, copies long, words binary"))

    found = (with_words(distinct.join(crowded_anchors, "anchor", "left_anti") if any_crowded else distinct)
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(partial(_searched, window=window),
                         "anchor long, run long, low int, high int"))
    if any_crowded:
        crowded = distinct.join(crowded_anchors, "anchor", "left_semi")
        windows = checkpointed(with_words(crowded).mapInArrow(
            partial(_windows, window=window),
            "anchor long, run long, low int, high int, code long, copies long"))
        repeated = windows.groupBy("code").agg(F.sum("copies").alias("times")).where("times > 1")
        found = found.unionByName(windows.join(repeated, "code").select(found.columns))

    spans = (runs.join(found, ["anchor", "run"])
             .groupBy("doc_id")
             .agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("low")).alias("start"),
                 (F.col("start") + F.col("high") + (window - 1)).alias("end"))).alias("spans")))
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _cut, f"doc_id {id_type}, n_words long, n_removed long, text string")
