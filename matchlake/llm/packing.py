"""Pack documents into training sequences of several permitted lengths.

Best fit over bins of variable capacity: pieces go, longest first, into the
open bin that they fill best. If none has room, a bin of the capacity with the
least cost per token opens; at the end each bin shrinks to the smallest
capacity that holds its contents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import WORD_PATTERN

#: Text bytes that are packed together; every share holds thousands of pieces.
SHARE_BYTES = 8_000_000
SCHEMA = ("sequence string, capacity int, n_tokens int, "
          "doc_ids array<long>, starts array<long>, texts array<string>")


def best_fit(lengths: Sequence[int], capacities: Sequence[int], overhead: int) -> list[list[int]]:
    """Bins of indexes into ``lengths`` (none above the largest capacity). A
    bin of capacity c costs c + overhead."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}  # open bins by free tokens
    rooms = 0  # bit r is set if a bin has r tokens free
    left = sum(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size = lengths[k]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size),
                       key=lambda c: ((c + overhead) / min(c, left), c))
            own = len(bins)
            bins.append([])
        bins[own].append(k)
        left -= size
        if room > size:
            with_room.setdefault(room - size, []).append(own)
            rooms |= 1 << (room - size)
    return bins


def cut(text: bytes, most: int) -> list[tuple[int, int, bytes]]:
    """(first word, tokens, text) of a document's pieces of up to ``most``
    tokens. A piece keeps the white space behind its words, so that the pieces
    join to the whole text; the last one has a token more for the text's end."""
    n_words = len(text.split())
    if n_words < most:
        return [(0, n_words + 1, text)]
    starts = [m.start() for m in re.finditer(WORD_PATTERN.encode(), text)] + [len(text)]
    edges = [*range(0, n_words, most), n_words] if n_words % most == 0 else range(0, n_words, most)
    at = [0, *(starts[e] for e in edges[1:]), len(text)]
    return [(e, min(most, n_words + 1 - e), text[at[k]:at[k + 1]]) for k, e in enumerate(edges)]


def _packed(table: pa.Table, capacities: tuple[int, ...], overhead: int) -> pa.Table:
    found = [(doc_id, *piece)
             for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text"))
             for piece in cut(text.as_buffer().to_pybytes() if text.is_valid else b"",
                              capacities[-1])]
    bins = best_fit([f[2] for f in found], capacities, overhead)
    sizes = [sum(found[k][2] for k in own) for own in bins]
    share = table.column("share")[0].as_py()
    offsets = np.cumsum([0, *map(len, bins)]).astype(np.int32)
    ordered = [found[k] for own in bins for k in own]
    lists = lambda values, kind: pa.ListArray.from_arrays(offsets, pa.array(values, kind))
    texts = pa.array([f[3] for f in ordered], pa.binary()).cast(pa.string())
    return pa.table({
        "sequence": [f"{share}-{k}" for k in range(len(bins))],
        "capacity": pa.array([min(c for c in capacities if c >= n) for n in sizes], pa.int32()),
        "n_tokens": pa.array(sizes, pa.int32()),
        "doc_ids": lists([f[0] for f in ordered], pa.int64()),
        "starts": lists([f[1] for f in ordered], pa.int64()),
        "texts": pa.ListArray.from_arrays(offsets, texts),
    })


def pack_documents(documents: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096),
                   overhead: int = 16) -> DataFrame:
    """Training sequences that hold all of ``documents`` (doc_id, text).

    Per sequence: its name, capacity and n_tokens, and for each piece in it the
    document, the piece's first word there and its text. A token is a word, and
    one more ends each document. Documents longer than the largest capacity are
    cut between words. Null and empty texts are a single end token; repeated
    rows are packed each. ``overhead`` is what a sequence costs besides its
    tokens. Other columns are ignored.
    """
    capacities = tuple(sorted(set(capacities)))
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    shares = max(1, -(-size // SHARE_BYTES))

    def pack(table: pa.Table) -> pa.Table:
        return _packed(table, capacities, overhead)

    return (docs.withColumn("share", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shares)))
            .groupBy("share").applyInArrow(pack, SCHEMA))
