"""Near-duplicate documents by fingerprints of 64 bits.

Each bit of a fingerprint is the majority of that bit over the hashes of all
word shingles, so similar texts get fingerprints that differ in few bits.

To find all pairs with at most d differing bits, the fingerprint is cut into
more than d pieces. The differences fall into at most d of them, so a close
pair agrees on some block made of all pieces but d. Fingerprints are joined on
every such block and then compared in full. Equal fingerprints are compared
once. Blocks that very many fingerprints share are cut again: their members
agree on the block's bits, so the same rule holds for the bits that are left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchlake.llm.components import connected_components
from matchlake.llm.hot_keys import join_hot
from matchlake.llm.words import mixed, pieces
from matchlake.session import checkpointed

SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: A block shared by more fingerprints than this is cut again.
CROWD = 20_000
#: Free bits that are not cut again: no more than 2**16 fingerprints can then
#: share a block.
LAST_BITS = 16
#: Shingles whose bits are counted at once.
STRETCH = 1 << 16


def fingerprint(text: bytes, size: int) -> int:
    """The majority of each bit over all shingles of ``size`` words, repeats
    included. A shorter text is one shingle; one without words gives zero."""
    words = [m.span() for m in WORD.finditer(text)]
    if not words:
        return 0
    joined = b" ".join(text[a:b] for a, b in words)
    ends = np.cumsum([b - a + 1 for a, b in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    ones, count = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, count, STRETCH):
        ranges = zip(starts[at:min(at + STRETCH, count)].tolist(), ends[at + size - 1:].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in ranges], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        found = [fingerprint(text.as_buffer().to_pybytes().lower() if text.is_valid else b"", size)
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64)),
        ], ["doc_id", "fingerprint"])


def block_masks(free: int, bits: int) -> list[int]:
    """Blocks of the ``free`` bits such that any two numbers with at most
    ``bits`` differences among them agree on a whole block."""
    places = [k for k in range(64) if free >> k & 1]
    spare = 3 if len(places) > 40 else 4
    cuts = np.array_split(places, bits + spare)
    return [sum(1 << int(k) for piece in chosen for k in piece)
            for chosen in combinations(cuts, spare)]


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Every block of each fingerprint's free bits: a key that tells the block
    and its value, and which bits are free after it."""
    masks: dict[int, np.ndarray] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 10_000):
            part = batch.slice(at, 10_000)
            prints, before, free = (part.column(c).to_numpy().view(np.uint64)
                                    for c in ("fingerprint", "key", "free"))
            for one in np.unique(free):
                own = np.flatnonzero(free == one)
                if int(one) not in masks:
                    masks[int(one)] = np.array(block_masks(int(one), bits), np.uint64)
                mask = masks[int(one)]
                keys = mixed(mixed(prints[own, None] & mask, np.broadcast_to(
                    mask, (len(own), len(mask)))), before[own, None])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.reshape(-1).view(np.int64)),
                    pa.array(np.tile(one & ~mask, len(own)).view(np.int64)),
                    pa.array(np.repeat(prints[own], len(mask)).view(np.int64)),
                ], ["key", "free", "fingerprint"])


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking a[k] with b[k]; every root is the least of its tree."""
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_runs(key: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """For numbers sorted by ``key``: the place of a root of each one's tree,
    where numbers of one key with at most ``bits`` differences are linked.
    Memory stays in proportion to the numbers, not to their pairs."""
    root, places = np.arange(len(key)), np.arange(len(key))
    found, waiting, step = [], 0, 1
    while len(places := places[places + step < len(key)]):
        places = places[key[places] == key[places + step]]
        apart = root[places] != root[places + step]
        near = np.bitwise_count(prints[places] ^ prints[places + step]) <= bits
        found.append(places[near & apart])
        found[-1] = np.stack([found[-1], found[-1] + step])
        waiting += found[-1].shape[1]
        if waiting > len(key):
            root, found, waiting = _merged(root, *np.concatenate(found, axis=1)), [], 0
        step += 1
    return _merged(root, *np.concatenate(found, axis=1)) if waiting else root


def _linked(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links from each fingerprint to the root of its tree within a block;
    rows come sorted by key."""
    held: list[pa.RecordBatch] = []

    def links(rows: pa.Table) -> pa.RecordBatch:
        key = rows.column("key").to_numpy()
        prints = rows.column("fingerprint").to_numpy()
        root = link_runs(key, prints.view(np.uint64), bits)
        own = np.flatnonzero(root != np.arange(len(root)))
        both = np.unique(np.stack([prints[own], prints[root[own]]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        last = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        if last or held and held[-1].column("key")[-1].as_py() != key[0]:
            yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield links(pa.Table.from_batches(held))


def close_pairs(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) that join all of the distinct ``prints`` (fingerprint)
    with at most ``bits`` differing bits into trees, found in shared blocks."""
    open_rows = prints.select("fingerprint", F.lit(0).cast("long").alias("key"),
                              F.lit(-1).cast("long").alias("free"))
    links = None
    while True:
        keys = open_rows.mapInArrow(partial(_blocks, bits=bits),
                                    "key long, free long, fingerprint long")
        sizes = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
                 .where("members > 1"))
        shared = checkpointed(keys.join(sizes, "key"))
        crowded = (F.col("members") > CROWD) & (F.bit_count("free") > LAST_BITS)
        found = (shared.where(~crowded).select("key", "fingerprint").repartition("key")
                 .sortWithinPartitions("key")
                 .mapInArrow(partial(_linked, bits=bits), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        open_rows = shared.where(crowded).select("fingerprint", "key", "free")
        if open_rows.isEmpty():
            return links.distinct()


def group_fingerprints(documents: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) linked by fingerprints that
    differ in at most ``bits`` bits: doc_id, fingerprint (a long that holds the
    64 bits) and component_id, the least doc_id that can be reached.

    Letters A-Z count as lower case. A text shorter than a shingle is one
    shingle; a null text or one without words has the fingerprint zero and is
    linked like any other. A row without doc_id gets a fingerprint but is
    linked with nothing and has no component_id. Rows that share a doc_id are
    linked by their own texts. Other columns are ignored.
    """
    signed = checkpointed(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_signed, size=shingle_words), "doc_id long, fingerprint long"))
    named = signed.where("doc_id IS NOT NULL")
    equal = checkpointed(named.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")))

    trees = connected_components(close_pairs(equal, bits)).select(
        F.col("node").alias("fingerprint"), "component")
    placed = checkpointed(equal.join(trees, "fingerprint", "left"))
    linked = placed.where("component IS NOT NULL")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"),
                                            F.count(F.lit(1)).alias("members"))
    groups = join_hot(linked, least, "component", "members").select(
        "fingerprint", "component_id", "copies").unionByName(
        placed.where("component IS NULL").select(
            "fingerprint", F.col("least").alias("component_id"), "copies"))
    return (join_hot(named, checkpointed(groups), "fingerprint", "copies")
            .select("doc_id", "fingerprint", "component_id")
            .unionByName(signed.where("doc_id IS NULL").select(
                "doc_id", "fingerprint", F.lit(None).cast("long").alias("component_id"))))
