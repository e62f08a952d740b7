"""Find benchmark items inside documents, allowing for small edits.

An item of n characters that occurs in a text with at most k edits shares at
least n - 7 - 8k of its 8-character sequences with it, on neighbouring
diagonals (the q-gram lemma). Shared sequences are counted in overlapping
bands of diagonals; a banded alignment settles the bands with enough of them.

Texts often quote only some of a long item, so long items are also searched for
in overlapping parts, by the same bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import mixed, pieces, text_bytes

Q = 8
#: Length of the parts of long items. A part starts every half of it, so a quote
#: half as long again holds a whole part.
PART_BYTES = 300
#: Characters of the items and their parts that are broadcast at once. More items take more
#: passes over the documents.
ITEM_CHARS = 4_000_000
#: Places in items that are counted at once; frequent phrases have many.
PLACES = 4_000_000
#: Characters of items that are aligned side by side.
ALIGNED_CHARS = 100_000
_FOLD = np.arange(256, dtype=np.uint8)  # A-Z as a-z, white space as a space
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _sequences(text: np.ndarray) -> np.ndarray:
    """The Q bytes from each position on, as one number."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(text) - Q + 1, "<u8", np.ascontiguousarray(text), strides=(1,))


def _with_parts(item: np.ndarray) -> list[np.ndarray]:
    """The item and, if it is long, its overlapping parts."""
    last = len(item) - PART_BYTES
    if last <= PART_BYTES // 2:
        return [item]
    return [item, *(item[k:k + PART_BYTES] for k in [*range(0, last, PART_BYTES // 2), last])]


class Items:
    """Benchmark items with an index of their character sequences. ``texts``
    holds the items and the parts of long ones, ``owner`` the item of each."""

    def __init__(self, ids: list, texts: list[str], error_rate: float):
        folded = [_FOLD[np.frombuffer(t.strip().encode(), np.uint8)] for t in texts]
        found = [(i, t) for i, t in zip(ids, folded) if len(t) >= Q]
        self.ids = [i for i, _ in found]
        split = [_with_parts(t) for _, t in found]
        self.texts = [t for texts in split for t in texts]
        self.owner = [k for k, texts in enumerate(split) for _ in texts]
        self.part = [k > 0 for texts in split for k in range(len(texts))]
        size = np.array([len(t) for t in self.texts], np.int64)
        # No more edits than the lemma can tell from chance.
        self.edits = np.minimum((error_rate * size).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - Q * self.edits
        codes = np.concatenate([_sequences(t) for t in self.texts] or [np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.first = np.unique(codes[order], return_index=True)
        self.first = np.append(self.first, len(codes))
        self.item = np.repeat(np.arange(len(size)), size - Q + 1)[order]
        self.at = np.concatenate([np.arange(n - Q + 1) for n in size] or [np.zeros(0, np.int64)])[order]
        self.sieve = np.zeros(1 << 24, bool)
        self.sieve[mixed(self.codes) >> np.uint64(40)] = True
        self.gap = 2 * int(size.max(initial=0)) + 2

    def _stretches(self, hit: np.ndarray, times: np.ndarray) -> Iterator[slice]:
        """Parts of the hits with about PLACES places in items each. They
        overlap by more than an item, so each occurrence is whole in one."""
        total, at, end = np.cumsum(times), 0, 0
        while end < len(hit):
            end = max(np.searchsorted(total, total[at] + PLACES, "right"),
                      np.searchsorted(hit, hit[at] + 2 * self.gap))
            yield slice(at, end)
            if end < len(hit):
                at = np.searchsorted(hit, hit[end] - self.gap)

    def search(self, texts: pa.Array) -> list[tuple[int, int, bool, int, int]]:
        """(row, item, in part, edits, byte) of every item found in a text,
        whole if possible, with its fewest edits and the byte where that
        occurrence begins, give or take the edits."""
        text, offsets = text_bytes(texts)
        text = _FOLD[text]
        codes = _sequences(text)
        hit = np.flatnonzero(self.sieve[mixed(codes) >> np.uint64(40)])
        place = np.searchsorted(self.codes, codes[hit])
        real = place < len(self.codes)
        real[real] = self.codes[place[real]] == codes[hit[real]]
        hit, place = hit[real], place[real]
        row = np.searchsorted(offsets, hit, "right") - 1
        inside = hit + Q <= offsets[row + 1]
        hit, place, row = hit[inside], place[inside], row[inside]
        best: dict[tuple[int, int], tuple[bool, int, int]] = {}
        for own in self._stretches(hit, self.first[place + 1] - self.first[place]):
            rows, items, begin = self._bands(hit[own], place[own], row[own])
            edits, at = aligned([self.texts[i] for i in items], text, offsets[rows],
                                offsets[rows + 1], begin, 2 * (self.edits[items] + 1))
            for k in np.flatnonzero(edits <= self.edits[items]).tolist():
                item = int(items[k])
                pair, found = (int(rows[k]), self.owner[item]), (self.part[item], int(edits[k]), int(at[k]))
                best[pair] = min(best.get(pair, found), found)
        return [(r, i, *found) for (r, i), found in best.items()]

    def _bands(self, hit: np.ndarray, place: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item and first diagonal of the bands that share enough sequences
        with an item."""
        # One entry for each place in an item with that sequence.
        times = self.first[place + 1] - self.first[place]
        entry = np.repeat(self.first[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        # The gap keeps the diagonals of neighbouring texts apart.
        diagonal = np.repeat(hit + row * self.gap, times) - self.at[entry] + self.gap
        key = (item << 42) | (diagonal // (self.edits[item] + 1))
        counted, first, shared = np.unique(np.concatenate([key, key - 1]),
                                           return_index=True, return_counts=True)
        item, band = counted >> 42, counted & ((1 << 42) - 1)
        enough = np.flatnonzero(shared >= self.least[item])
        row = np.repeat(row, times)[first[enough] % max(1, len(key))]
        begin = band[enough] * (self.edits[item[enough]] + 1) - self.gap - row * self.gap
        return row, item[enough], begin


def aligned(items: list[np.ndarray], text: np.ndarray, low: np.ndarray, high: np.ndarray,
            begin: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the fewest edits that turn it into a part of
    ``text[low:high]`` along the diagonals ``begin`` up to ``begin + width``, and
    that part's place after ``low``. Many items are aligned at once."""
    size = np.array([len(i) for i in items], np.int64)
    edits, at = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    order, done = np.argsort(-size, kind="stable"), 0  # those that end first come last
    while done < len(order):
        own = order[done:done + max(1, ALIGNED_CHARS // int(size[order[done]]))]
        done += len(own)
        longest, lanes = int(size[own[0]]), np.arange(int(width[own].max()), dtype=np.int32)
        symbols = np.zeros((len(own), longest), np.int16)
        for row, k in zip(symbols, own):
            row[:size[k]] = items[k]
        place = begin[own, None] + np.arange(longest + len(lanes))
        inside = (place >= low[own, None]) & (place < high[own, None])
        beside = np.full(place.shape, 256, np.int16)  # what lies outside matches nothing
        beside[inside] = text[place[inside]]
        closed = np.where(lanes < width[own, None], 0, 1 << 20).astype(np.int32)
        cost = closed.copy()
        live = np.searchsorted(-size[own], -np.arange(longest), "left")
        for k, n in enumerate(live.tolist()):
            new = cost[:n] + (beside[:n, k:k + len(lanes)] != symbols[:n, k, None])
            np.minimum(new[:, :-1], cost[:n, 1:] + 1, out=new[:, :-1])  # a character of the item is missing
            new = np.minimum.accumulate(new - lanes, axis=1) + lanes  # extra characters in the text
            np.maximum(new, closed[:n], out=cost[:n])
        lane = cost.argmin(axis=1)
        edits[own] = cost[np.arange(len(own)), lane]
        at[own] = np.maximum(0, begin[own] + lane - low[own])
    return edits, at


def _item_blocks(documents: DataFrame, benchmark: DataFrame, error_rate: float) -> Iterator:
    """Broadcast indexes of all items, each of a bounded part of them."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = F.length("text") * F.when(F.length("text") > PART_BYTES, 3).otherwise(1)
    size = items.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, -(-size // ITEM_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield documents.sparkSession.sparkContext.broadcast(
            Items([r[0] for r in rows], [r[1] for r in rows], error_rate))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame,
                         error_rate: float = 0.1) -> DataFrame:
    """(doc_id, item_id, edits, start_byte, in_part) for each benchmark item that
    occurs in a document with edits to at most ``error_rate`` of its characters.
    Items of over 450 characters are also found if only a part of 300
    characters occurs; edits and place are then those of the part.

    Letters A-Z and kinds of white space count as equal. Items shorter than 8
    characters identify no text and are not searched for; nulls and empty texts
    match nothing. Repeated documents are reported one by one.
    """
    types = [documents.schema["doc_id"].dataType.simpleString(),
             benchmark.schema["item_id"].dataType.simpleString()]
    item_type = pa.int64() if types[1] == "bigint" else None

    def found_by(shared) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text", 1 << 20):
                found = shared.value.search(batch.column("text"))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                    pa.array([shared.value.ids[f[1]] for f in found], item_type),
                    pa.array([f[3] for f in found], pa.int32()),
                    pa.array([f[4] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.bool_()),
                ], ["doc_id", "item_id", "edits", "start_byte", "in_part"])

        return documents.select("doc_id", "text").mapInArrow(
            search, f"doc_id {types[0]}, item_id {types[1]}, edits int, start_byte long, in_part boolean")

    parts = [found_by(shared) for shared in _item_blocks(documents, benchmark, error_rate)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame,
                      error_rate: float = 0.1) -> DataFrame:
    """``documents`` without those that hold a benchmark item, or a part of a
    long one, see ``find_benchmark_items``.

    Null and empty texts stay, and so does everything if the benchmark is
    empty. Every row is searched by itself, also repeated ones and those without
    doc_id. Other columns are carried along, whatever their names."""
    for shared in _item_blocks(documents, benchmark, error_rate):
        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text", 1 << 20):
                bad = pa.array(sorted({f[0] for f in shared.value.search(batch.column("text"))}),
                               pa.int64())
                rows = pa.array(np.arange(batch.num_rows))
                yield batch.filter(pc.invert(pc.is_in(rows, value_set=bad)))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
