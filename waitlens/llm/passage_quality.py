"""Quality of documents, by attention over their passages.

A label says whether a document is good, not where it is bad. Each passage of
64 words is described by how it is written (word lengths, repetition, capitals,
kinds of characters) and encoded. A gated attention network learns from the
document labels how much each passage counts, and the weighted mean of the
encodings is scored. Every passage of a text takes part.

Null and empty texts are one empty passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.samples import labelled_texts
from waitlens.llm.tables import fold, read
from waitlens.llm.words import Words, blocks

PASSAGE_WORDS = 64
#: Labelled documents to learn from, for each class.
TRAINING_DOCUMENTS = 1_000
ENCODING, ATTENTION = 16, 8
THRESHOLD = 0.3

#: Kinds of bytes whose share of a passage is a feature.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".",
    b",",
    b"!?",
    b"|",
    b"#$%&*",
    b"@/:=_+~^<>[]{}\\",
    b"()\"';-",
    b"\n",
)
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _i
_KIND[list(b" \t\r\x0b\x0c")] = len(KINDS) + 1
FEATURES = len(KINDS) + 7


def passages(run: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a run of documents, and where each document's begin."""
    words = Words(run)
    counts = np.diff(words.offsets)
    each = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bags = np.concatenate([[0], np.cumsum(each)])
    nth = np.arange(bags[-1]) - np.repeat(bags[:-1], each)
    first = np.repeat(words.offsets[:-1], each) + nth * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, np.repeat(words.offsets[1:], each))
    size = last - first
    x = np.zeros((len(first), FEATURES), np.float32)
    full = np.flatnonzero(size)
    if not len(full):
        return x, bags
    first, last, size = first[full], last[full], size[full]
    start, stop = words.starts[first], words.stops[last - 1]
    length = np.maximum(stop - start, 1)
    kinds = _KIND[words.data]
    for k in range(len(KINDS) + 1):
        upto = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int32)])
        x[full, k] = (upto[stop] - upto[start]) / length
    letters = np.concatenate([[0], np.cumsum(words.stops - words.starts)])
    x[full, -6] = (letters[last] - letters[first]) / size / 10
    same = np.concatenate([[0, 0], np.cumsum(words.hashes[1:] == words.hashes[:-1])])
    x[full, -5] = (same[last] - same[np.minimum(first + 1, last)]) / size
    # Distinct words: sort each passage's hashes, with the places past its end all alike.
    at = first[:, None] + np.arange(PASSAGE_WORDS)
    table = np.where(at < last[:, None], words.hashes[np.minimum(at, len(words.hashes) - 1)], np.uint64(0))
    table.sort(axis=1)
    distinct = 1 + (table[:, 1:] != table[:, :-1]).sum(1) - (size < PASSAGE_WORDS)
    x[full, -4] = 1 - distinct / size
    x[full, -3] = size / PASSAGE_WORDS
    x[full, -2] = np.log(length / size) / 3
    x[full, -1] = 1
    return x, bags


@dataclass
class AttentionModel:
    """Encoder ``tanh(x E)``, attention ``w (tanh(h V) * sigmoid(h U))`` and a linear score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for standardised passages; ``starts``: first passage of each document."""
        p = self.weights
        h = np.tanh(x @ p["encoder"] + p["shift"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = (t * s) @ p["w"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "s": s, "bag": bag, "a": a, "z": z, "logit": z @ p["score"] + p["bias"]}

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each whole text is of good quality."""
        out = []
        for run in blocks(texts):
            x, bags = passages(run)
            out.append(self.forward((x - self.mean) / self.scale, bags[:-1])["logit"])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -50, 50))) if out else np.zeros(0)


def learn(texts: Sequence[str], labels: Sequence[int], base_rate: float | None = None, steps: int = 250) -> AttentionModel:
    """Fit the network; ``base_rate`` is the good share where the sample's own differs from it."""
    rng = np.random.default_rng(11)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encoder": draw(FEATURES, ENCODING), "shift": np.zeros(ENCODING), "V": draw(ENCODING, ATTENTION), "U": draw(ENCODING, ATTENTION),
        "w": np.zeros(ATTENTION), "score": np.zeros(ENCODING), "bias": np.zeros(1),
    }
    parts, starts, n = [np.zeros((0, FEATURES), np.float32)], [np.zeros(0, np.int64)], 0
    for run in blocks(texts):
        x, bags = passages(run)
        parts.append(x)
        starts.append(bags[:-1] + n)
        n += len(x)
    x, start, y = np.concatenate(parts), np.concatenate(starts), np.asarray(labels, np.float64)
    if not len(y):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    model = AttentionModel(x.mean(0), x.std(0) + 0.02, weights)
    x = (x - model.mean) / model.scale
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    weights["bias"][:] = np.log(share / (1 - share))
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f, p = model.forward(x, start), weights
        off = (1 / (1 + np.exp(-f["logit"])) - y) / len(y)
        dz = (off[:, None] * p["score"])[f["bag"]]
        da = (f["h"] * dz).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, start)[f["bag"]])
        dt = de[:, None] * p["w"] * f["s"] * (1 - f["t"] ** 2)
        ds = de[:, None] * p["w"] * f["t"] * f["s"] * (1 - f["s"])
        dh = (f["a"][:, None] * dz + dt @ p["V"].T + ds @ p["U"].T) * (1 - f["h"] ** 2)
        slopes = {
            "encoder": x.T @ dh, "shift": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ ds,
            "w": (f["t"] * f["s"]).T @ de, "score": f["z"].T @ off, "bias": np.array([off.sum()]),
        }
        for k, slope in slopes.items():
            slope = slope + (1e-4 * p[k] if k != "bias" else 0)
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope**2 - second[k])
            p[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    if base_rate is not None:
        real = np.clip(base_rate, 1e-3, 1 - 1e-3)
        weights["bias"] += np.log(real / (1 - real)) - np.log(share / (1 - share))
    return model


def learn_from_labels(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from the labelled documents (``doc_id``, ``quality``), at most about ``documents`` of each class."""
    texts, marks, rate = labelled_texts(docs, labels, "quality", documents)
    return learn(texts, marks, rate)


def score(text: Column, model: AttentionModel) -> Column:
    """Quality from 0 to 1 of a text column."""

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch.to_pylist()), pa.float64())

    return quality(text)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out of learning."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = learn_from_labels(docs, read(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
