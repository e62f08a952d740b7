"""Score texts with a log-bilinear language model.

The model predicts a symbol from the two before it. Symbols are the most
frequent words and, for all other words, classes by their last letters; a word
of a class has its smoothed share of the class's counts. So every word, known or
not, has a probability, and they sum to one.

Word counts cover all training texts. Each task trains on its own texts by
noise-contrastive estimation, starting from the same parameters, and the
results are averaged by numbers of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import Words, mixed, pieces, split_words
from matchlake.session import checkpointed

#: Words whose counts every task holds.
SHARED_WORDS = 1 << 17
CLASSES, SIZE, NOISE, BATCH = 256, 16, 32, 8192
SMOOTHING = 0.1
#: Stands for the end of a text, which counts as a token.
END = np.uint64(0x1234_5678_9ABC_DEF1)
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1 << 20


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, classes and first positions of all tokens, ends included."""
    last = words.text[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.text[words.end - 2], 0).astype(np.uint64)
    kind = (mixed(last, before) >> np.uint64(56)).astype(np.int16)
    return (np.insert(words.code, words.first[1:], END), np.insert(kind, words.first[1:], 0),
            words.first + np.arange(len(words.first)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        code, kind, n = (np.concatenate(x) for x in zip(*held))
        unique, first, back = np.unique(code, return_index=True, return_inverse=True)
        return unique, kind[first], np.bincount(back, n).astype(np.int64)

    def out() -> pa.RecordBatch:
        code, kind, n = merged()
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(kind), pa.array(n)],
                                          ["word", "class", "n"])

    for batch in pieces(batches, "text"):
        code, kind, _ = _tokens(split_words(batch.column("text"), lower=True))
        held.append((code, kind, np.ones(len(code))))
        held[:] = [merged()]
        if len(held[0][0]) > HELD_WORDS:
            yield out()
            held.clear()
    if held:
        yield out()


def symbol_words(distinct: int) -> int:
    """How many words get a symbol of their own. It grows with the words of the
    corpus, slowly, as tables of all pairs of symbols are held in memory: 720
    for a hundred thousand words, 4,500 for a billion."""
    return round(72 * max(distinct, 1) ** 0.2)


@dataclass
class Model:
    """``context`` (one more row for the start of a text) and ``output`` hold a
    vector for each symbol; ``scale`` weighs the two context positions."""

    codes: np.ndarray  # of the shared words, sorted
    counts: np.ndarray
    symbol: np.ndarray  # of each shared word, or -1
    log_share: np.ndarray  # of a symbol among all tokens
    class_total: np.ndarray  # smoothed counts of each class's words
    context: np.ndarray
    output: np.ndarray
    scale: np.ndarray
    bias: np.ndarray

    @property
    def symbols(self) -> int:
        return len(self.output)

    @property
    def words(self) -> int:
        """Symbols that stand for a word; the others are classes."""
        return self.symbols - CLASSES

    def look_up(self, code: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (-1 if it is not a shared word) and symbol."""
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        known = self.codes[at] == code
        symbol = np.where(known, self.symbol[at], -1)
        return (np.where(known, self.counts[at], -1),
                np.where(symbol < 0, self.words + kind, symbol))

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.output, self.scale, self.bias]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits by either context symbol, and every context's normaliser,
        which is one product of two matrices."""
        far, near = ((self.context * s) @ self.output.T for s in self.scale)
        near = near + self.bias
        total = np.exp(far.astype(np.float64)) @ np.exp(near.astype(np.float64)).T
        return far, near, np.log(total).astype(np.float32)


def _before(symbol: np.ndarray, first: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """The two symbols in front of each token, or ``none``."""
    far, near = (np.concatenate([np.full(k, none), symbol])[:len(symbol)] for k in (2, 1))
    starts = first[:-1]
    near[starts] = far[starts] = none
    second = starts[np.diff(first) > 1] + 1
    far[second] = none
    return far, near


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by row number."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    ordered = rows[order]
    edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    out = np.zeros((size, *values.shape[1:]), np.float32)
    out[ordered[edges]] = np.add.reduceat(values[order], edges, axis=0)
    return out


class Trainer:
    """Noise-contrastive estimation with noise words shared by a batch."""

    def __init__(self, model: Model):
        self.model = model
        self.parts = [p.copy() for p in model.parameters()]
        self.seen = [np.full(p.shape, 1e-2, np.float32) for p in self.parts]
        self.random = np.random.default_rng(11)
        self.shares = np.exp(model.log_share.astype(np.float64))
        self.shares /= self.shares.sum()

    def learn(self, far: np.ndarray, near: np.ndarray, target: np.ndarray) -> None:
        context, output, scale, bias = self.parts
        symbols = self.model.symbols
        noise = self.random.choice(symbols, NOISE, p=self.shares)
        offset = self.model.log_share + np.log(NOISE)
        a, b, own = context[far], context[near], output[target]
        guess = scale[0] * a + scale[1] * b
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        real = sigmoid((guess * own).sum(axis=1) + bias[target] - offset[target]) - 1
        fake = sigmoid(guess @ output[noise].T + (bias - offset)[noise])
        back = real[:, None] * own + fake @ output[noise]
        n = np.float32(len(target))
        noisy = np.zeros_like(output)
        np.add.at(noisy, noise, fake.T @ guess)
        changes = [
            _summed(far, scale[0] * back, symbols + 1) + _summed(near, scale[1] * back, symbols + 1),
            _summed(target, real[:, None] * guess, symbols) + noisy,
            np.stack([(a * back).sum(axis=0), (b * back).sum(axis=0)]),
            np.bincount(target, real, symbols) + np.bincount(noise, fake.sum(axis=0), symbols),
        ]
        for part, seen, change in zip(self.parts, self.seen, changes):
            change = (change / n).astype(np.float32)
            seen += change**2 * n
            part -= 0.05 * change * np.sqrt(n) / np.sqrt(seen)


def _trained(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """One row per task: its parameters times its tokens, and the tokens."""
    trainer, tokens = Trainer(shared.value), 0
    for batch in pieces(batches, "text"):
        code, kind, first = _tokens(split_words(batch.column("text"), lower=True))
        _, target = trainer.model.look_up(code, kind)
        far, near = _before(target, first, trainer.model.symbols)
        for at in range(0, len(target), BATCH):
            own = slice(at, at + BATCH)
            trainer.learn(far[own], near[own], target[own])
        tokens += len(target)
    if tokens:
        flat = np.concatenate([p.reshape(-1) for p in trainer.parts]).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"sums": [(flat * tokens).tobytes()], "tokens": [tokens]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, tokens = None, 0
    for batch in batches:
        for row in batch.to_pylist():
            own = np.frombuffer(row["sums"])
            sums, tokens = own if sums is None else sums + own, tokens + row["tokens"]
    if tokens:
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()], "tokens": [tokens]})


def _start(counts: DataFrame) -> tuple[Model, int, int]:
    """A model that predicts each symbol by its share alone, all training
    tokens and all distinct ones."""
    # Only words that can be among the most frequent are sorted in one place.
    sizes = (counts.groupBy(F.floor(8 * F.log2("n")).alias("size"))
             .agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect())
    least, found = 1, 0
    for row in sorted(sizes, key=lambda r: -r["size"]):
        if found < SHARED_WORDS:
            least, found = row["least"], found + row["words"]
    top = (counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(SHARED_WORDS)
           .toArrow())
    code = top.column("word").to_numpy().view(np.uint64)
    n, kind = top.column("n").to_numpy(), top.column("class").to_numpy()
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    total, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class.collect():
        total[row["class"]], words[row["class"]] = row["n"], row["words"]
    tokens, distinct = int(total.sum()), int(words.sum())
    known = symbol_words(distinct)
    symbols, own = known + CLASSES, slice(0, known)  # these leave their classes
    total -= np.bincount(kind[own], n[own], CLASSES)
    words -= np.bincount(kind[own], minlength=CLASSES)
    class_total = total + SMOOTHING * (words + 1)
    mass = np.zeros(symbols)
    mass[:len(n[own])] = n[own]
    mass[known:] = class_total
    # Symbols for words that do not exist, as in tiny corpora, stay impossible.
    log_share = np.log(np.maximum(mass, 1e-9) / mass.sum()).astype(np.float32)
    symbol = np.where(np.arange(len(code)) < known, np.arange(len(code)), -1)
    order = np.argsort(code)
    random = np.random.default_rng(5)
    vectors = lambda rows: random.normal(0, 0.1, (rows, SIZE)).astype(np.float32)
    return Model(code[order], n[order], symbol[order], log_share, class_total, vectors(symbols + 1),
                 vectors(symbols), np.ones((2, SIZE), np.float32), log_share.copy()), tokens, distinct


def _scored(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Per text what the shared words tell, and its other words' codes."""
    model = shared.value
    by_far, by_near, normaliser = model.tables()
    log_class = np.log10(model.class_total)
    for batch in pieces(batches, "text"):
        code, kind, first = _tokens(split_words(batch.column("text"), lower=True))
        count, symbol = model.look_up(code, kind)
        far, near = _before(symbol, first, model.symbols)
        bits = (by_far[far, symbol] + by_near[near, symbol] - normaliser[far, near]) / np.log(10)
        shared_word = count >= 0
        base = np.where(shared_word, np.log10(np.maximum(count, 0) + SMOOTHING), 0)
        inner = np.where(symbol >= model.words,
                         base - log_class[np.maximum(symbol - model.words, 0)], 0)
        sums = lambda x: pa.array(np.add.reduceat(x, first[:-1], dtype=np.float64))
        rare = np.flatnonzero(~shared_word)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("learned"), pa.array(np.diff(first)),
            sums(shared_word).cast(pa.int64()), sums(base), sums(bits + inner),
            pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32),
                                     pa.array(code[rare].view(np.int64))),
        ], ["doc_id", "learned", "n_tokens", "n_known", "base", "score", "rare"])


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probabilities of all ``documents`` (doc_id, text) under a model
    learned from those that satisfy ``learn_from``.

    Per row: doc_id, learned (whether it was learned from), n_tokens (words and
    the end), n_known (tokens seen in training), train_tokens, base_score (by
    smoothed word shares alone) and score (by the model). A null or empty text
    is an end alone. Without training texts all words are unknown and both
    scores are 0.
    """
    docs = documents.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    training = docs.where("learned").select("text")
    counts = checkpointed(
        training.mapInArrow(_counted, "word long, class short, n long")
        .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))
    if counts.isEmpty():
        zero = {"n_known": 0, "train_tokens": 0, "base_score": 0.0, "score": 0.0}
        n = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1
        return docs.select("doc_id", "learned", n.cast("long").alias("n_tokens"), *(
            F.lit(v).cast("double" if isinstance(v, float) else "long").alias(k) for k, v in zero.items()))

    model, tokens, distinct = _start(counts)
    context = documents.sparkSession.sparkContext
    first = context.broadcast(model)
    found = training.mapInArrow(lambda x: _trained(x, first), "sums binary, tokens long")
    sums = found.repartition(8).mapInArrow(_added, "sums binary, tokens long").toArrow()
    found = list(_added(sums.to_batches()))
    flat, at = np.frombuffer(found[0].column("sums")[0].as_py()) / found[0].column("tokens")[0].as_py(), 0
    for part in model.parameters():
        part[...] = flat[at:at + part.size].reshape(part.shape)
        at += part.size

    shared = context.broadcast(model)
    scored = checkpointed(docs.mapInArrow(
        lambda x: _scored(x, shared), f"doc_id {kind}, learned boolean, n_tokens long, n_known long, "
        "base double, score double, rare array<long>")).withColumn("row", F.monotonically_increasing_id())
    words = scored.select("row", F.explode("rare").alias("word")).join(
        counts.select("word", "n"), "word", "left")
    rare = words.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (distinct + 1))))
        .alias("base_score"),
        (F.col("score") + more).alias("score"))
