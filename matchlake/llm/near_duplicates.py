"""Near-duplicate documents by a multi-index join of MinHash signatures.

Each document's set of word shingles gets a signature of 60 numbers of 16
bits. The signatures are split into 10 chunks of 6 numbers. Two signatures
that differ in fewer than 20 numbers have a chunk with at most one difference,
so documents are looked up by every chunk with each one of its numbers left
out. Pairs of a similarity of 0.8 differ in 12 numbers on average and miss all
chunks with a probability of about 2 in 100,000.

Documents that share a key meet in one group, where links are confirmed on the
full sets. A group yields a tree of links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.words import Words, grams, mixed, pieces, split_words
from matchlake.session import checkpointed

CHUNKS, CHUNK = 10, 6
#: Shingles compared within one task; larger groups are cut into blocks.
BLOCK_SHINGLES = 2_000_000
_FACTORS = mixed(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles; a shorter text is one shingle."""
    shingles = grams(words.code, size)
    for first, end in zip(words.first[:-1], words.first[1:]):
        if end - first >= size:
            yield np.unique(shingles[first:end - size + 1])
        else:
            yield np.array([int.from_bytes(blake2b(words.code[first:end].tobytes(),
                                                   digest_size=8).digest(), "little")]
                           if end > first else [], np.uint64)


def _identity(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = np.multiply.outer(_FACTORS, shingles[at:at + 4096])
        np.minimum(least, part.min(axis=1), out=least)
    return (mixed(least) >> np.uint64(48)).astype("<u2")


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        sets = list(_shingle_sets(split_words(batch.column("text"), lower=True), size))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_identity(s) for s in sets], pa.binary()),
            pa.array([_signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ], ["doc_id", "n_shingles", "identity", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of each signature, with each one of its numbers left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            values = np.frombuffer(b"".join(part.column("signature").to_pylist()), "<u2")
            values = values.reshape(len(part), CHUNKS, CHUNK).astype(np.uint64)
            keys = np.empty((len(part), CHUNKS, CHUNK), np.uint64)
            for out in range(CHUNK):
                key = mixed(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out))
                key = np.broadcast_to(key, (len(part), CHUNKS))
                for k in range(CHUNK):
                    if k != out:
                        key = mixed(key, values[:, :, k])
                keys[:, :, out] = key
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.reshape(-1).view(np.int64)),
                pa.array(np.repeat(part.column("doc_id").to_numpy(), CHUNKS * CHUNK)),
            ], ["key", "doc_id"])


def _groups(shared: DataFrame) -> DataFrame:
    """(group, doc_id): documents that have a key in common meet in a group.

    A group is named after the document that shares keys most often within two
    steps; usually all keys of some copies then lead to the same group. Where
    they do not, a document is a member of several.
    """
    label = shared.groupBy("doc_id").agg(
        F.struct(F.sum("members").alias("weight"), "doc_id").alias("label"))
    for step in range(2):
        placed = shared.join(label, "doc_id")
        by_key = placed.groupBy("key").agg(F.max("label").alias("label"))
        if step == 0:
            label = (shared.join(by_key, "key").groupBy("doc_id").agg(F.max("label").alias("label")))
            label = checkpointed(label)
    return (shared.join(by_key, "key")
            .select(F.col("label.doc_id").alias("group"), "doc_id").distinct())


def _member_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each listed document, for each of its groups."""
    for batch in pieces(batches, "text", 1 << 20):
        sets = [s if _identity(s) == identity.as_py() else None for s, identity in zip(
            _shingle_sets(split_words(batch.column("text"), lower=True), size),
            batch.column("identity"))]
        for row, own in enumerate(sets):
            if own is not None:  # another row may have the same doc_id
                groups = batch.column("groups")[row].values
                yield pa.RecordBatch.from_arrays([
                    groups, pa.repeat(batch.column("doc_id")[row], len(groups)),
                    pa.array([own.tobytes()] * len(groups), pa.binary()),
                ], ["group", "doc_id", "shingles"])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``start``, one after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


def _overlaps(inside: np.ndarray, codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many codes of each listed set are ``inside`` another one."""
    return np.add.reduceat(inside[codes[_ranges(first, size)]], np.cumsum(size) - size, dtype=np.int64)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The root of each set's component, where two sets are linked if ``100 *
    shared >= percent * united``.

    With all shingles ordered from rare to frequent, linked sets have one in
    common among the first of each, of which there are as many as a linked set
    may lack, and one more. So a set is held only against those listed under
    its first shingles and not reached yet. Pages of one template, which share
    only its frequent shingles, are not compared at all.
    """
    size = np.array([len(s) for s in sets])
    first = np.cumsum(size) - size
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    owner = np.repeat(np.arange(len(sets)), size)
    codes = np.sort(owner * len(times) + rank[codes]) % len(times)
    heads = size - (percent * size + 99) // 100 + 1
    listed = _ranges(first, heads)
    listed = listed[np.argsort(codes[listed], kind="stable")]
    shingle, holder = codes[listed], owner[listed]

    root = np.full(len(sets), -1)
    inside = np.zeros(len(times), bool)
    left = indexed = len(sets)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], waiting, left = seed, [seed], left - 1
        while waiting and left:
            if 2 * left <= indexed:
                still = root[holder] < 0
                shingle, holder, indexed = shingle[still], holder[still], left
            one = waiting.pop()
            own = codes[first[one]:first[one] + size[one]]
            start, end = (np.searchsorted(shingle, own[:heads[one]], side) for side in ("left", "right"))
            near = np.unique(holder[_ranges(start, end - start)])
            near = near[(root[near] < 0) & (100 * np.minimum(size[near], size[one])
                                            >= percent * np.maximum(size[near], size[one]))]
            if not len(near):
                continue
            inside[own] = True
            both = _overlaps(inside, codes, first[near], size[near])
            inside[own] = False
            near = near[100 * both >= percent * (size[one] + size[near] - both)]
            root[near] = seed
            left -= len(near)
            waiting.extend(near.tolist())
    return root


def _linked(table: pa.Table, percent: int) -> pa.Table:
    hub = table.column("group").to_numpy() != table.column("doc_id").to_numpy()
    table = table.take(pa.array(np.argsort(hub, kind="stable")))  # the group's namesake first
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    root = link_sets(sets, percent)
    return table.select(["group", "doc_id"]).append_column(
        "root", table.column("doc_id").take(pa.array(root)))


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Tree links (doc_id, root) within all groups of ``members`` (group,
    doc_id, n_shingles, shingles).

    A group beyond BLOCK_SHINGLES is cut into blocks that are linked one by
    one, each with the group's namesake. What that one reaches needs no links
    among itself; only the other documents are held against all blocks.
    """
    schema = "group long, doc_id long, root long"

    def link(table: pa.Table) -> pa.Table:
        return _linked(table, percent)

    size = F.length("shingles") / 8
    blocks = (members.groupBy("group").agg(F.ceil(F.sum(size) / BLOCK_SHINGLES).alias("blocks")))
    members = members.join(blocks, "group")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    members = checkpointed(members.withColumn("block", own))
    spread = members.withColumn("block", F.explode(F.when(
        F.col("group") == F.col("doc_id"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .otherwise(F.array("block"))))
    linked = (spread.select("group", "block", "doc_id", "shingles").groupBy("group", "block")
              .applyInArrow(link, schema))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return linked
    linked = checkpointed(linked)
    apart = large.join(linked.where("root <> group").select("group", "doc_id").distinct(),
                       ["group", "doc_id"])
    slices = apart.groupBy("group").agg(F.ceil(F.sum(size) / BLOCK_SHINGLES).alias("slices"))
    apart = apart.join(slices, "group")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    cells = (large.join(slices, "group").withColumn("slice", each("slices"))
             .select("group", "block", "slice", "doc_id", "shingles")
             .unionByName(apart.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(1)), "slices"))
                          .withColumn("block", each("blocks"))
                          .select("group", "block", "slice", "doc_id", "shingles")))
    return linked.unionByName(cells.groupBy("group", "block", "slice").applyInArrow(link, schema))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate documents.

    ``documents`` (doc_id, text) gives per row: doc_id, n_shingles (distinct
    shingles of the lower-cased text), component_id (the least doc_id that can
    be reached over links) and kept (doc_id = component_id). Documents are
    linked if their shingle sets have at least ``percent`` percent of their
    union in common.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has none and is linked with nothing. A row without doc_id is
    linked with nothing, has no component_id and is kept. Rows that share a
    doc_id are one document. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    signed = checkpointed(docs.mapInArrow(
        partial(_signed, size=shingle_words),
        "doc_id long, n_shingles long, identity binary, signature binary"))
    equal = checkpointed(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("identity")
                         .agg(F.min("doc_id").alias("doc_id"), F.max("signature").alias("signature")))

    keys = equal.select("doc_id", "signature").mapInArrow(_keys, "key long, doc_id long")
    often = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    shared = checkpointed(keys.join(often, "key"))
    groups = _groups(shared).groupBy("doc_id").agg(F.collect_list("group").alias("groups"))
    members = (docs.join(groups.join(equal.drop("signature"), "doc_id"), "doc_id")
               .mapInArrow(partial(_member_sets, size=shingle_words),
                           "group long, doc_id long, shingles binary"))
    links = _links(members, percent).select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    copies = signed.where("n_shingles > 0").join(
        equal.select("identity", F.col("doc_id").alias("same_as")), "identity", "left")
    components = connected_components(links)
    found = (copies.join(components, F.col("same_as") == F.col("node"), "left")
             .select("doc_id", "n_shingles",
                     F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "same_as"))
                     .alias("component_id"))
             .unionByName(signed.where("n_shingles = 0").select(
                 "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``documents`` with one row of each component of near duplicates, the one
    with the least doc_id. Rows without doc_id all stay."""
    gone = (near_duplicates(documents, shingle_words, percent)
            .groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
            .where("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"))
    gone = checkpointed(gone)
    rest = documents.join(gone, "doc_id", "left_anti")
    repeated = documents.join(gone.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.unionByName(repeated)
