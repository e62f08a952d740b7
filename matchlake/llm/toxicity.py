"""A convolutional text classifier for toxic documents.

Every word is the sum of hashed embeddings of itself and its beginnings.
Filters over one, two and three words are maximised over the whole text, and a
logistic layer turns the maxima into a score. The model is trained in numpy on
a bounded number of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import mixed, pieces, split_words

#: Documents to train on; a fixed share of them sets scale and thresholds.
TRAINING_DOCUMENTS = 6_000
#: Longer texts are scored but not learned from, so that what training gathers
#: has a bound in bytes, too.
LONGEST_LEARNED = 1 << 16
BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)  # bytes
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Hashes in fewer training documents than this have no embedding, so that
#: single documents cannot be learned by heart.
LEAST_DOCUMENTS = 4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers (one row per word) and each text's first word."""
    words = split_words(texts, lower=True)
    padded = np.append(words.text, np.zeros(8, np.uint8))
    eight = np.ndarray(len(words.text) + 1, "<u8", padded, strides=(1,))[words.start]
    length = words.end - words.start
    out = [words.code]
    for size in BEGINNINGS:
        part = mixed(eight & np.uint64((1 << 8 * size) - 1), np.uint64(size))
        out.append(np.where(length >= size, part, words.code))
    return (np.stack(out, axis=1) >> np.uint64(46)).astype(np.int32), words.first


@dataclass
class Classifier:
    embedding: np.ndarray
    filters: list[np.ndarray]  # (width, SIZE, FILTERS) each
    bias: np.ndarray
    weights: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's greatest filter values, at least 0, and where they are
        (-1: nowhere)."""
        texts, n = len(first) - 1, len(ids)
        best = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32)
        place = np.full(best.shape, -1)
        if not n:
            return best, place
        words = self.embedding[ids].sum(axis=1)
        ends = np.repeat(first[1:], np.diff(first))
        full = np.flatnonzero(np.diff(first))
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            value = words @ filters[0]
            for ahead in range(1, width):
                value[:n - ahead] += (words @ filters[ahead])[ahead:]
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            value += self.bias[own]
            value[np.arange(n) + width > ends] = 0
            top = np.maximum.reduceat(value, first[full])
            best[full, own] = np.maximum(top, 0)
            row, column = np.nonzero(value == np.repeat(top, np.diff(first)[full], axis=0))
            where = np.searchsorted(first, row, "right") - 1
            place[where, column + k * FILTERS] = np.where(best[where, column + k * FILTERS] > 0, row, -1)
        return best, place

    def score(self, texts: pa.Array) -> np.ndarray:
        best, _ = self.pooled(*features(texts))
        raw = best @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * raw + self.scale[1], -50, 50)))


def _steps(model: Classifier, ids: np.ndarray, first: np.ndarray, label: np.ndarray,
           rounds: int, rng: np.random.Generator) -> None:
    """Adagrad on the logistic loss. Only the words under a maximum move."""
    parts = [model.embedding, *model.filters, model.bias, model.weights]
    seen = [np.full(p.shape, 1e-3, np.float32) for p in parts]

    def move(k: int, change: np.ndarray, rows=slice(None)) -> None:
        seen[k][rows] += change**2
        parts[k][rows] -= 0.1 * change / np.sqrt(seen[k][rows])

    share = np.where(label == 1, 0.5 / max(label.mean(), 1e-6), 0.5 / max(1 - label.mean(), 1e-6))
    for _ in range(rounds):
        order = rng.permutation(len(label))
        for at in range(0, len(order), 64):
            own = order[at:at + 64]
            size = first[own + 1] - first[own]
            starts = np.concatenate([[0], np.cumsum(size)])
            batch = ids[np.repeat(first[own] - starts[:-1], size) + np.arange(starts[-1])]
            best, place = model.pooled(batch, starts)
            raw = best @ model.weights[:-1] + model.weights[-1]
            error = share[own] * (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - label[own]) / len(own)
            into = error[:, None] * model.weights[:-1] * (place >= 0)
            change = np.append(error @ best, error.sum()) + 1e-4 * model.weights
            text, column = np.nonzero(into)
            rows, changes = [], []
            for k, width in enumerate(WIDTHS):
                mine = column // FILTERS == k
                at_word, filter_ = place[text[mine], column[mine]], column[mine] % FILTERS
                by = into[text[mine], column[mine]].astype(np.float32)
                step = np.zeros_like(model.filters[k])
                for ahead in range(width):
                    hashes = batch[at_word + ahead]
                    word = model.embedding[hashes].sum(axis=1)
                    np.add.at(step[ahead].T, filter_, by[:, None] * word)
                    rows.append(hashes.reshape(-1))
                    changes.append(np.repeat(by[:, None] * model.filters[k][ahead][:, filter_].T,
                                             hashes.shape[1], axis=0))
                move(1 + k, step)
            move(len(parts) - 2, into.sum(axis=0).astype(np.float32))
            move(len(parts) - 1, change.astype(np.float32))
            if rows and len(all_rows := np.concatenate(rows)):
                unique, back = np.unique(all_rows, return_inverse=True)
                total = np.zeros((len(unique), SIZE), np.float32)
                np.add.at(total, back, np.concatenate(changes))
                total[unique == 0] = 0  # bucket 0 stands for unknown hashes
                move(0, total, unique)


def train(texts: pa.Array, label: np.ndarray, languages: list, rounds: int = 8,
          seed: int = 7) -> Classifier | None:
    """A classifier, or None without labels of both kinds. Every fifth text is
    kept apart to set the score's scale and a threshold for each language."""
    apart = np.arange(len(label)) % 5 == 4
    if len(set(label[~apart].tolist())) < 2:
        return None
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = Classifier(normal(BUCKETS, SIZE), [normal(w, SIZE, FILTERS) for w in WIDTHS],
                       np.zeros(len(WIDTHS) * FILTERS, np.float32), normal(len(WIDTHS) * FILTERS + 1))
    known = texts.filter(pa.array(~apart))
    ids, first = features(known)
    text_of = np.repeat(np.arange(len(known)), np.diff(first))
    toxic = label[~apart] == 1
    there = np.zeros((2, BUCKETS), np.int64)  # texts with each hash: toxic, others
    for column in ids.T:
        pairs = np.unique(text_of * np.int64(BUCKETS) + column)
        for row, kind in enumerate((True, False)):
            own = pairs[toxic[pairs // BUCKETS] == kind] % BUCKETS
            there[row] += np.bincount(own, minlength=BUCKETS)
    rare = there.sum(axis=0) < LEAST_DOCUMENTS
    rare[0] = True
    # Start with how much more often a hash occurs in toxic texts, which the
    # filters see from the first step on; maxima alone would rarely reach it.
    odds = np.log((there[0] + 0.5) / (toxic.sum() + 1)) - np.log((there[1] + 0.5) / ((~toxic).sum() + 1))
    model.embedding *= 0.2
    model.embedding[:, 0] = odds.clip(-4, 4) / 4
    model.embedding[rare] = 0
    for filters in model.filters:
        filters[:, 0] = np.abs(filters[:, 0])
    _steps(model, np.where(rare[ids], 0, ids), first, label[~apart].astype(np.float32), rounds, rng)
    _calibrate(model, texts.filter(pa.array(apart)), label[apart],
               [x for x, k in zip(languages, apart) if k])
    return model


def _calibrate(model: Classifier, texts: pa.Array, label: np.ndarray, languages: list) -> None:
    """Fit the score's scale, then per language the threshold with the best
    balance of precision and recall."""
    if len(set(label.tolist())) == 2:
        raw = np.log(np.clip(p := model.score(texts), 1e-9, 1 - 1e-9) / np.clip(1 - p, 1e-9, 1))
        x, a, b = raw / (raw.std() + 1e-9), 1.0, 0.0
        for _ in range(10_000):
            error = 1 / (1 + np.exp(-(a * x + b))) - label
            a, b = a - 0.5 * ((error * x).mean() + 1e-4 * a), b - 0.5 * error.mean()
        model.scale = (a / (raw.std() + 1e-9), b)
    score = model.score(texts)
    for language in {*languages, None}:
        own = np.array([language is None or x == language for x in languages], bool)
        real, mine = label[own], score[own]
        options = np.linspace(0.1, 0.9, 17)
        right = [2 * (real[mine >= t]).sum() / max(1, (mine >= t).sum() + real.sum()) for t in options]
        if len(right) and real.sum():
            best = np.flatnonzero(np.array(right) == max(right))
            model.thresholds[language or ""] = float(options[best[len(best) // 2]])


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column,
                   most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, score, flagged) for every row of ``documents`` (doc_id, text,
    lang). The score, 0 to 1, depends on the text alone; ``flagged`` compares it
    with the threshold of the document's language.

    The model learns from up to ``most`` labelled documents that satisfy
    ``learn_from``, taken in the order of their hashed ids, except texts of more
    than LONGEST_LEARNED bytes. Null and empty texts are scored as a text
    without words. Rows that share a doc_id are scored one by one. Without
    labels of both kinds every score is 0. Other columns are ignored.
    """
    labels = (labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .where(learn_from).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_LEARNED
    rows = (documents.select("doc_id", "text", "lang").where(short).join(labels, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most).toArrow())
    texts = rows.column("text").combine_chunks()
    model = train(texts, rows.column("toxic").to_numpy().astype(np.int64),
                  rows.column("lang").to_pylist()) if len(rows) else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches, "text", 1 << 20):
            found = model.score(batch.column("text")) if model else np.zeros(batch.num_rows)
            limits = model.thresholds if model else {}
            limit = [limits.get(x or "", limits.get("", 0.5)) for x in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.astype(np.float64)), pa.array(found >= limit)],
                ["doc_id", "score", "flagged"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.col("lang").cast("string")).mapInArrow(
        score, f"doc_id {kind}, score double, flagged boolean")
