"""Document quality from labelled documents, by attention over their passages.

A label says that a document is good or bad, not which part makes it so. Every passage is encoded to a short vector; a
gated attention layer, learned from the document labels alone, weighs the passages; the weighted sum is scored. A bad
stretch in a long good-looking document is thus heard instead of being averaged away.

The model has a few thousand parameters and is fitted on a bounded sample of labelled documents; every document is
scored, in whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import map_arrow, slices, source, stored
from riskframe.llm.words import text_words

PASSAGE_WORDS = 64
SLICE_BYTES = 1 << 18  # of text encoded at once; more no longer fits a core's cache
MOST_TRAINING_DOCUMENTS = 6000
# Passages of the training sample that the driver holds at most (about 200 bytes each), in whole documents.
MOST_TRAINING_PASSAGES = 400_000
LEXICAL_BUCKETS = 32
HIDDEN, ATTENTION, ROUNDS, RATE, DECAY = 16, 8, 300, 0.03, 1e-4
# Byte classes whose shares describe a passage: upper case, digits, sentence marks, exclamations, other symbols, line ends.
_MARKS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#*$%&|<>=_/\\@+~^`{}[]", b"\n"]
_CLASSES = np.stack([np.isin(np.arange(256), np.frombuffer(marks, np.uint8)) for marks in _MARKS])
FEATURES = len(_MARKS) + 6 + LEXICAL_BUCKETS


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words, and the row each belongs to; a text without words is one zero passage."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    hashes, first, last = text_words(data, offsets - offsets[0])
    bounds = np.searchsorted(first, offsets - offsets[0])
    words = np.diff(bounds)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    rows = np.repeat(np.arange(len(column)), passages)
    features = np.zeros((len(rows), FEATURES), np.float32)
    if not len(hashes):
        return features, rows
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], words)
    of = np.repeat(np.cumsum(passages) - passages, words) + place // PASSAGE_WORDS
    begins = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    ends = np.append(begins[1:], len(of)) - 1
    used, count = of[begins], (ends - begins + 1).astype(np.float32)
    low, high = first[begins], last[ends]
    size = (high - low).astype(np.float32)
    for k, marks in enumerate(_CLASSES):
        seen = np.append(0, np.cumsum(marks[data], dtype=np.int64))
        features[used, k] = np.sqrt((seen[high] - seen[low]) / size)
    length = (last - first).astype(np.float32)
    k = len(_CLASSES)
    features[used, k] = np.add.reduceat(length, begins) / count / 10
    features[used, k + 1] = np.add.reduceat((length <= 3).astype(np.float32), begins) / count
    features[used, k + 2] = np.add.reduceat((length > 12).astype(np.float32), begins) / count
    mixed = np.sort(hashes >> np.uint64(24) | of.astype(np.uint64) << np.uint64(40))  # a passage's equal words meet
    new = np.append(True, mixed[1:] != mixed[:-1])
    features[used, k + 3] = np.add.reduceat(new.astype(np.float32), begins) / count
    features[used, k + 4] = np.log1p(count) / np.log(PASSAGE_WORDS)
    features[used, k + 5] = 1
    buckets = of * LEXICAL_BUCKETS + (hashes % np.uint64(LEXICAL_BUCKETS)).astype(np.int64)
    features[:, k + 6 :] = np.sqrt(np.bincount(buckets, minlength=len(rows) * LEXICAL_BUCKETS).reshape(-1, LEXICAL_BUCKETS) / PASSAGE_WORDS)
    return features, rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sums(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Column sums of the row ranges that begin at ``starts``."""
    return np.stack([np.add.reduceat(column, starts) for column in np.ascontiguousarray(x.T)], 1)


@dataclass
class AttentionModel:
    """Encoder e, attention v and gate u with their weights w, and scorer s; ``mean`` and ``scale`` of the features.

    All are single precision, as the features are.
    """

    mean: np.ndarray
    scale: np.ndarray
    p: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.p
        h = np.tanh(x @ p["e"] + p["e0"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        logits = (t * g) @ p["w"]
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[rows])
        weights /= np.add.reduceat(weights, starts)[rows]
        z = _sums(weights[:, None] * h, starts)
        return h, t, g, weights, z, _sigmoid(z @ p["s"] + p["s0"])

    def score(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Chance of a good label for each row; ``rows`` ascend from 0 without gaps."""
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        return self._forward((features - self.mean) / self.scale, starts, rows)[-1]

    def step(self, x: np.ndarray, starts: np.ndarray, rows: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss."""
        p = self.p
        h, t, g, a, z, score = self._forward(x, starts, rows)
        error = (score - y) * importance
        dz = error[:, None] * p["s"]
        da = (dz[rows] * h).sum(1)
        dlogit = a * (da - np.add.reduceat(a * da, starts)[rows])
        dt, dg = dlogit[:, None] * p["w"] * g * (1 - t * t), dlogit[:, None] * p["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz[rows] + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
        return {"e": x.T @ dh, "e0": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg, "w": (t * g).T @ dlogit, "s": z.T @ error, "s0": error.sum(keepdims=True)}


def fit(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Fit by Adam on all given documents at once; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    shapes = {"e": (FEATURES, HIDDEN), "v": (HIDDEN, ATTENTION), "u": (HIDDEN, ATTENTION), "w": (ATTENTION,), "s": (HIDDEN,)}
    p = {name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()} | {"e0": np.zeros(HIDDEN, np.float32), "s0": np.zeros(1, np.float32)}
    mean, scale = (features.mean(0, np.float64), features.std(0, np.float64) + 0.02) if len(features) else (np.zeros(FEATURES), np.ones(FEATURES))
    mean, scale = mean.astype(np.float32), scale.astype(np.float32)
    model = AttentionModel(mean, scale, p)
    if not len(labels):
        p["s"][:] = 0  # nothing to learn from: every score is 0.5
        return model
    x, starts = (features - mean) / scale, np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    good = labels.mean()
    importance = np.where(labels == 1, 0.5 / max(good, 1e-9), 0.5 / max(1 - good, 1e-9)) / len(labels)
    labels, importance = labels.astype(np.float32), importance.astype(np.float32)
    first, second = ({name: np.zeros_like(v) for name, v in p.items()} for _ in range(2))
    for k in range(1, ROUNDS + 1):
        for name, gradient in model.step(x, starts, rows, labels, importance).items():
            gradient = gradient + DECAY * p[name]
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.99 * second[name] + 0.01 * gradient**2
            p[name] -= RATE * (first[name] / (1 - 0.9**k)) / (np.sqrt(second[name] / (1 - 0.99**k)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit on at most ``most`` documents whose label (1 or 0) isn't held out, half of them of each label if there are as many.

    Documents are taken in order of a hash of their id. Rows without id, text or label teach nothing.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("label_id"), "quality")
    known = known.groupBy("label_id").agg(F.min("quality").alias("quality"))
    chosen = None
    for label in (0, 1):  # two top-k reports, so no group is ranked in one task
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("label_id"), "label_id").limit(most // 2)
        chosen = part if chosen is None else chosen.unionAll(part)
    picked = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    picked = picked.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))  # at most ``most`` rows

    def encode(batches):
        for part in slices(batches, "text", SLICE_BYTES):
            features, rows = encode_passages(part.column("text"))
            cuts = np.searchsorted(rows, np.arange(len(part) + 1))
            blobs = [features[a:b].astype("<f4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality").cast(pa.int32()), pa.array(blobs, pa.binary())], names=["doc_id", "quality", "features"])

    # Written first, so that all tasks encode at once; the driver then fetches the few rows part by part.
    rows = stored(map_arrow(picked.select("doc_id", "quality", "text"), encode, "doc_id long, quality int, features binary"), "training-passages")
    bags, found, held = [], [], 0
    for row in sorted(rows.toLocalIterator(), key=lambda r: (r.doc_id, r.features)):
        bag = np.frombuffer(row.features, "<f4").reshape(-1, FEATURES)
        if held + len(bag) <= MOST_TRAINING_PASSAGES:
            held += len(bag)
            bags.append(bag)
            found.append(row.quality)
    numbers = np.repeat(np.arange(len(bags)), [len(b) for b in bags]) if bags else np.zeros(0, np.int64)
    return fit(np.concatenate(bags) if bags else np.zeros((0, FEATURES)), numbers, np.array(found, float))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """Chance that a text would be labelled good, from the text alone; a NULL text counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(*encode_passages(b.column(0))) for b in slices([pa.RecordBatch.from_arrays([column], names=["text"])], "text", SLICE_BYTES)]
        return pa.array(np.concatenate(parts).astype(float) if parts else np.zeros(0), pa.float64())

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality. Without any usable label all scores are 0.5. Repeated rows each give a row.
    """
    model = train(docs, labels)
    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    return classify(source(spark, root, "documents"), source(spark, root, "labels"))
