"""Language of every word in mixed text, by a linear-chain conditional random field.

A word's evidence comes from hashed features: the word itself, its first and
last letters, and its character n-grams. Learned transitions say how likely a
text stays in a language from one word to the next, and forward-backward gives
each word's probabilities in the light of its neighbours. A document's language
is the one with the largest expected number of words.

Training needs only documents with one main language each. Words carry their
document's label, and chains spliced from two documents show the model changes
of language. Chains are runs of up to 64 words; all words of a text take part.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.tables import fold, read
from waitlens.llm.words import ALPHANUMERIC, Words, blocks

UNKNOWN = "und"
BUCKETS = 1 << 17
CHAIN = 64
#: Documents of each language to learn from, and chains taken from them in all.
TRAINING_DOCUMENTS = 300
TRAINING_CHAINS = 8_000

LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False


def word_features(words: Words, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of the words ``data[first:last]``, and the word of each."""
    each, length = np.arange(len(first)), last - first
    found, owners = [words.hash(first, last, 1)], [each]
    for n in (2, 3):
        found += [words.hash(first, np.minimum(first + n, last), 2 * n), words.hash(np.maximum(last - n, first), last, 2 * n + 1)]
        owners += [each, each]
    for n in (2, 3, 4):
        count = np.maximum(length - n + 1, 0)
        owner = np.repeat(each, count)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
        found.append(words.hash(start, start + n, 10 + n))
        owners.append(owner)
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


def chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word indices of all chains, one row each; which of them are words; and each chain's document."""
    counts = np.diff(offsets)
    each = -(-counts // CHAIN)
    owner = np.repeat(np.arange(len(counts)), each)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    at = (offsets[:-1][owner] + nth * CHAIN)[:, None] + np.arange(CHAIN)
    held = at < offsets[1:][owner][:, None]
    return np.where(held, at, 0), held, owner


def forward_backward(potentials: np.ndarray, held: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probabilities of each language at each word of all chains, and on demand the expected moves between languages.

    ``potentials`` (chains, words, languages) are at most 1; a chain's words come before its empty places.
    """
    n, steps, k = potentials.shape
    forward, backward = np.empty_like(potentials), np.ones_like(potentials)
    state = potentials[:, 0] / potentials[:, 0].sum(1, keepdims=True)
    forward[:, 0] = state
    for t in range(1, steps):
        state = (state @ moves) * potentials[:, t]
        state /= state.sum(1, keepdims=True)
        forward[:, t] = state
    for t in range(steps - 2, -1, -1):
        after = (potentials[:, t + 1] * backward[:, t + 1]) @ moves.T
        backward[:, t] = np.where(held[:, t + 1, None], after / after.sum(1, keepdims=True), 1)
    found = forward * backward
    found /= found.sum(2, keepdims=True)
    if not count_moves:
        return found, None
    later = potentials[:, 1:] * backward[:, 1:]
    norm = np.einsum("cti,ij,ctj->ct", forward[:, :-1], moves, later, optimize=True)
    weight = np.where(held[:, 1:], 1 / norm, 0)
    return found, moves * np.einsum("cti,ctj->ij", forward[:, :-1] * weight[..., None], later, optimize=True)


@dataclass
class WordLanguageModel:
    languages: list[str]
    weights: np.ndarray  # (buckets, languages)
    moves: np.ndarray  # log-potentials from language to language

    def word_probabilities(self, run: Sequence[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words of a run, its chains' places and documents, and each place's probabilities (0 where there is no word)."""
        words = Words(run, LETTERS)
        at, held, owner = chains(words.offsets)
        if not len(at) or not self.languages:
            return words, at[:0], owner[:0], np.zeros((0, CHAIN, len(self.languages)))
        _, some, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        bucket, word = word_features(words, words.starts[some], words.stops[some])
        scores = np.stack([np.bincount(word, self.weights[bucket, j], len(some)) for j in range(len(self.languages))], 1)
        potentials = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))[which][at]
        potentials[~held] = 1
        found, _ = forward_backward(potentials, held, np.exp(self.moves))
        found[~held] = 0
        return words, at, owner, found

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of a text with its language."""
        data = text.encode("utf-8", "replace")
        words, at, _, found = self.word_probabilities([data])
        out = []
        for place, p in zip(at.reshape(-1), found.reshape(-1, len(self.languages))):
            if p.any():
                out.append((words.data[words.starts[place] : words.stops[place]].tobytes().decode("utf-8", "replace"), self.languages[int(p.argmax())]))
        return out

    def languages_of(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Main language of each whole text, and its share of the text's words."""
        names, shares = [], []
        for run in blocks(texts):
            _, _, owner, found = self.word_probabilities(run)
            each = found.sum(1)
            total = np.stack([np.bincount(owner, each[:, j], len(run)) for j in range(len(self.languages))], 1) if self.languages else np.zeros((len(run), 1))
            best, size = total.argmax(1), total.sum(1)
            names += [self.languages[b] if s else UNKNOWN for b, s in zip(best, size)]
            shares += (total.max(1) / np.maximum(size, 1e-9)).clip(0, 1).tolist()
        return names, shares


def learn(texts: Sequence[str], languages: Sequence[str], steps: int = 40) -> WordLanguageModel:
    """Fit the field to texts whose words are mostly of the given language."""
    names = sorted(set(languages))
    k, rng = len(names), np.random.default_rng(5)
    model = WordLanguageModel(names, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    if k < 2:
        return model
    label = np.array([names.index(x) for x in languages])
    words = Words([t.encode("utf-8", "replace") for t in texts], LETTERS)
    at, held, owner = chains(words.offsets)
    if not len(at):
        return model
    some = np.sort(rng.permutation(len(at))[:TRAINING_CHAINS])
    at, held, label = at[some], held[some], np.repeat(label[owner[some]][:, None], CHAIN, 1)
    other, cut = rng.permutation(len(at)), rng.integers(1, CHAIN, len(at))
    spliced = (np.arange(CHAIN) >= cut[:, None]) & held & held[other]
    at = np.concatenate([at, np.where(spliced, at[other], at)])
    label = np.concatenate([label, np.where(spliced, label[other], label)])
    held = np.concatenate([held, held])

    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    bucket, word = word_features(words, words.starts[first], words.stops[first])
    place = which[at]
    truth = np.eye(k)[label] * held[..., None]
    seen = np.zeros((k, k))
    np.add.at(seen, (label[:, :-1][held[:, 1:]], label[:, 1:][held[:, 1:]]), 1)
    total = held.sum()
    moments = [np.zeros_like(a) for a in (model.weights, model.weights, model.moves, model.moves)]
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(word, model.weights[bucket, j], len(first)) for j in range(k)], 1)
        potentials = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))[place]
        potentials[~held] = 1
        found, moved = forward_backward(potentials, held, np.exp(model.moves), count_moves=True)
        off = ((found - truth) * held[..., None]).reshape(-1, k) / total
        by_word = np.stack([np.bincount(place.reshape(-1), off[:, j], len(first)) for j in range(k)], 1)
        slopes = (
            np.stack([np.bincount(bucket, by_word[word, j], BUCKETS) for j in range(k)], 1) + 1e-6 * model.weights,
            (moved - seen) / total,
        )
        for value, slope, (m, v) in zip((model.weights, model.moves), slopes, (moments[:2], moments[2:])):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    model.weights = model.weights.astype(np.float32)
    return model


def learn_from_documents(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> WordLanguageModel:
    """Learn from documents with ``text`` and ``lang``, about ``documents`` of each language and at most twice as many."""
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return learn([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, int((1 << 40) * min(1.0, documents / n)))])
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) < share[F.col("lang")]).limit(2 * documents * len(counts))
    rows = sorted((r.lang, r.text) for r in picked.toLocalIterator())
    return learn([t for _, t in rows], [lang for lang, _ in rows])


def predict(text: Column, model: WordLanguageModel) -> Column:
    """Main language and its share of the words, as a struct, of a text column."""

    @F.arrow_udf("struct<lang: string, share: double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, shares = model.languages_of(batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())], names=["lang", "share"])

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, language(text)).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("share")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out of learning."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = learn_from_documents(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))
