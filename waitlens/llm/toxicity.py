"""Toxicity of documents, by a factorization machine over hashed terms.

A document's terms are its distinct words and their first letters, hashed into
a fixed number of buckets. The machine adds a weight for each term and, for
each pair of terms, the product of their factor vectors, so that an insult
together with a mention of a group can weigh more than the two alone.

It learns from a bounded sample of labelled documents. Terms whose share
differs clearly between the classes take part; all others weigh nothing, so
the length of a clean text does not move its score. Null and empty texts have
no terms and get the base rate.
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
from waitlens.llm.words import ALPHANUMERIC, Words, blocks

BUCKETS = 1 << 20
#: First bytes of a word that are terms of their own: stems of inflected words.
STEMS = (4, 5)
#: Labelled documents to learn from, for each class.
TRAINING_DOCUMENTS = 3_000
#: Terms that take part: at most so many, each in so many documents, this far from chance.
MOST_TERMS, LEAST_DOCUMENTS, LEAST_DEVIATION = 768, 3, 4.0
FACTORS = 8
THRESHOLD = 0.3


def terms(run: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all terms of a run of documents, and the document of each."""
    words = Words(run, ALPHANUMERIC)
    owners = words.owners()
    found = [words.hashes] + [words.hash(words.starts, np.minimum(words.starts + n, words.stops), n) for n in STEMS]
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.tile(owners, len(found))


@dataclass
class FactorizationMachine:
    slots: np.ndarray  # of each bucket: its term, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Of rows of 0 and 1, a column for each term."""
        sums = x @ self.factors
        return self.bias + x @ self.weights + 0.5 * (sums**2 - x @ self.factors**2).sum(1)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic."""
        out = []
        for run in blocks(texts):
            buckets, owners = terms(run)
            found = self.slots[buckets]
            held = np.flatnonzero(found >= 0)
            pairs = np.unique(owners[held] * len(self.weights) + found[held])
            owner, term = np.divmod(pairs, max(len(self.weights), 1))
            n = len(run)
            sums = np.stack([np.bincount(owner, self.factors[term, f], n) for f in range(self.factors.shape[1])], 1)
            squares = np.bincount(owner, (self.factors[term] ** 2).sum(1), n)
            out.append(self.bias + np.bincount(owner, self.weights[term], n) + 0.5 * ((sums**2).sum(1) - squares))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -50, 50))) if out else np.zeros(0)


def learn(texts: Sequence[str], labels: Sequence[int], base_rate: float | None = None, steps: int = 200) -> FactorizationMachine:
    """Fit a machine; ``base_rate`` is the toxic share where the sample's own differs from it."""
    y = np.asarray(labels, dtype=np.float64)
    n, positive = len(y), float(np.sum(labels))
    owners, buckets, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for run in blocks(texts):
        bucket, owner = terms(run)
        pair = np.unique((owner + start) * BUCKETS + bucket)
        owners.append(pair // BUCKETS)
        buckets.append(pair % BUCKETS)
        start += len(run)
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    held = np.bincount(bucket, minlength=BUCKETS)
    toxic = np.bincount(bucket, y[owner], BUCKETS)
    rate = held / max(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        away = np.abs(toxic / positive - (held - toxic) / (n - positive)) / np.sqrt(rate * (1 - rate) * (1 / positive + 1 / (n - positive))) if 0 < positive < n else held * 0.0
    away = np.where((held >= LEAST_DOCUMENTS) & (held < n), np.nan_to_num(away), 0)
    chosen = np.argsort(-away, kind="stable")[:MOST_TERMS]
    chosen = np.sort(chosen[away[chosen] >= LEAST_DEVIATION])
    slots = np.full(BUCKETS, -1, np.int32)
    slots[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.float32)
    used = slots[bucket] >= 0
    x[owner[used], slots[bucket[used]]] = 1

    odds = lambda share: np.log(np.clip(share, 1e-4, 1 - 1e-4) / (1 - np.clip(share, 1e-4, 1 - 1e-4)))
    share = positive / n if n else 0.5
    rng = np.random.default_rng(7)
    machine = FactorizationMachine(slots, odds(share), np.zeros(len(chosen), np.float32), rng.normal(0, 0.05, (len(chosen), FACTORS)).astype(np.float32))
    moments = [np.zeros_like(a) for a in (machine.weights, machine.weights, machine.factors, machine.factors)]
    bias_moments = [0.0, 0.0]
    for step in range(1, steps + 1 if len(chosen) else 1):
        off = ((1 / (1 + np.exp(-np.clip(machine.logits(x), -30, 30))) - y) / n).astype(np.float32)
        sums = x @ machine.factors
        slopes = (
            x.T @ off + 1e-5 * machine.weights,
            x.T @ (off[:, None] * sums) - (x.T @ off)[:, None] * machine.factors + 1e-4 * machine.factors,
        )
        rate = 0.15 / np.sqrt(1 + step / 50)
        for value, slope, (first, second) in zip((machine.weights, machine.factors), slopes, (moments[:2], moments[2:])):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        slope = float(off.sum())
        bias_moments = [bias_moments[0] + 0.1 * (slope - bias_moments[0]), bias_moments[1] + 0.01 * (slope**2 - bias_moments[1])]
        machine.bias -= rate * (bias_moments[0] / (1 - 0.9**step)) / (np.sqrt(bias_moments[1] / (1 - 0.99**step)) + 1e-7)
    if base_rate is not None:
        machine.bias += odds(base_rate) - odds(share)
    return machine


def learn_from_labels(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Learn from the labelled documents (``doc_id``, ``toxic``), at most about ``documents`` of each class."""
    texts, marks, rate = labelled_texts(docs, labels, "toxic", documents)
    return learn(texts, marks, rate)


def score(text: Column, machine: FactorizationMachine) -> Column:
    """Toxicity from 0 to 1 of a text column."""

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(machine.scores(batch.to_pylist()), pa.float64())

    return toxicity(text)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out of learning."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    machine = learn_from_labels(docs, read(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
