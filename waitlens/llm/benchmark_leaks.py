"""Benchmark passages in training documents, by spaced seeds.

A spaced seed hashes the words at fixed places of a short window and ignores
the rest, so a replaced word does not always spoil it. Seeds of the documents
and of the benchmark are joined; around each meeting the two word sequences
are laid side by side, and an overlap counts if enough of its words agree.

Items shorter than an overlap must be in the document as a whole. They have
seeds of their own, of which one stays intact wherever the words are that may
be replaced; items of up to four words must agree in all.

Words are runs of letters and digits without regard to the case of ``A-Z``.
Documents and items that are null or have no words have no overlaps.
Items with the same words count as the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.membership import Membership, membership
from waitlens.llm.tables import read
from waitlens.llm.words import ALPHANUMERIC, BASE, Words, blocks, mix
from waitlens.session import new_work_dir

#: Words side by side that make an overlap (a whole item, if it has fewer), and the share that agrees.
OVERLAP_WORDS = 20
AGREEMENT = 0.8


def sparing(span: int, parts: int, spared: int) -> tuple[str, ...]:
    """Seeds that each ignore another choice of ``spared`` parts of a window, so as many replaced words leave one intact."""
    return tuple("".join("01"[i % parts not in out] for i in range(span)) for out in combinations(range(parts), spared))


#: Seeds by the fewest words of the items that have them: places of a window that count (1) and that may differ (0).
SEEDS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: sparing(5, 3, 1),
    7: sparing(7, 3, 1),
    10: sparing(10, 5, 2),
    15: sparing(15, 5, 3),
    OVERLAP_WORDS: ("1101100101", "1011010011", "1110010110"),
}
#: Words beside a seed of a long item that are looked at with it.
WINDOW = 10

STRETCH = "array<struct<first: int, words: array<long>, seeds: array<long>, places: array<int>>>"


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hashes of one seed at every place of a word sequence where it fits."""
    n = len(words) - len(mask) + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.full(n, int(mask[::-1], 2), np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(BASE) + words[i : i + n]
    return mix(total)


def stretches(texts: Sequence[str | None], known: Membership | None, kinds: Sequence[int] = tuple(SEEDS)) -> list[list[dict]]:
    """Of each text, the stretches of words around seeds of ``kinds`` that ``known`` has; without it, whole items with their own seeds."""
    out: list[list[dict]] = []
    for run in blocks(texts):
        words = Words(run, ALPHANUMERIC)
        sizes = np.diff(words.offsets)
        places, hashes, widths = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for kind in kinds:
            if known is None:
                longer = min((k for k in SEEDS if k > kind), default=np.inf)
                has = (sizes >= kind) & (sizes < longer)
                # The seeds at the first word are enough for items that must be there as a whole.
                own = np.flatnonzero(np.repeat(has, sizes)) if kind == OVERLAP_WORDS else words.offsets[:-1][has]
            for mask in SEEDS[kind]:
                found = seed_hashes(words.hashes, mask)
                some = own[own < len(found)] if known is None else np.flatnonzero(known(found))
                places.append(some)
                hashes.append(found[some])
                widths.append(np.full(len(some), len(mask)))
        place, value = np.concatenate(places), np.concatenate(hashes)
        owner = np.searchsorted(words.offsets, place, side="right") - 1
        within = place + np.concatenate(widths) <= words.offsets[owner + 1]  # a seed must not reach into the next document
        order = np.argsort(place[within], kind="stable")
        place, value, owner = place[within][order], value[within][order], owner[within][order]
        found_here: list[list[dict]] = [[] for _ in run]
        cuts = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) > 2 * OVERLAP_WORDS)) + 1 if known is not None else np.flatnonzero(np.diff(owner)) + 1
        for part in np.split(np.arange(len(place)), cuts) if len(place) else []:
            i = int(owner[part[0]])
            low, high = int(words.offsets[i]), int(words.offsets[i + 1])
            first, last = max(low, int(place[part[0]]) - OVERLAP_WORDS), min(high, int(place[part[-1]]) + WINDOW + OVERLAP_WORDS)
            if known is None:
                first, last = low, high
            found_here[i].append({
                "first": first - low, "words": words.hashes[first:last].view(np.int64), "seeds": value[part].view(np.int64), "places": (place[part] - first).astype(np.int32),
            })
        out += found_here
    return out


def _stretch_table(df: DataFrame, key: str, known: Membership | None, kinds: Sequence[int] = tuple(SEEDS)) -> DataFrame:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))]))

    @F.arrow_udf(STRETCH)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(stretches(batch.to_pylist(), known, kinds), kind)

    return df.select(F.col(key).alias(key), F.explode(found(F.col("text"))).alias("s")).select(key, "s.*")


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Where word ``i`` of an item stands beside word ``i + shift``: start in ``doc``, words and agreeing words of the best overlap that passes."""
    low, high = max(0, shift), min(len(doc), len(item) + shift)
    size = min(OVERLAP_WORDS, len(item))
    if high - low < size:
        return None
    same = doc[low:high] == item[low - shift : high - shift]
    upto = np.concatenate([[0], np.cumsum(same)])
    good = upto[size:] - upto[:-size] >= AGREEMENT * size
    if not good.any():
        return None
    # Windows that pass and touch are one overlap; the longest is told.
    at = np.flatnonzero(good)
    parts = np.split(at, np.flatnonzero(np.diff(at) > size) + 1)
    part = max(parts, key=lambda p: p[-1] - p[0])
    start, stop = int(part[0]), int(part[-1]) + size
    return low + start, stop - start, int(upto[stop] - upto[start])


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Items of equal words count once, under their smallest id; items
    without an id are found too. Those of fewer than ``least_words`` words are left
    out: a single word is in many documents that never saw the benchmark.
    ``first_word`` (in the document), ``n_words`` and ``n_same`` tell the longest
    overlap. Without documents or items there are no rows.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "leaks")
    _stretch_table(benchmark.select("item_id", "text"), "item_id", None).where(F.size("words") >= least_words).groupBy("words").agg(
        F.min("item_id").alias("item_id"), F.first("seeds").alias("seeds"), F.first("places").alias("places")
    ).withColumn("item", F.monotonically_increasing_id()).write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")
    seeds = items.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(F.col("s.seeds").alias("seed"), "item", F.col("s.places").alias("item_place")).distinct()
    known = membership(seeds, "seed")
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(OVERLAP_WORDS))).distinct().collect()]
    kinds = sorted({max(k for k in SEEDS if k <= n) for n in sizes})
    # Only stretches that share a seed with the benchmark leave the scan of the documents.
    _stretch_table(docs.select("doc_id", "text"), "doc_id", known, kinds).withColumn("stretch", F.monotonically_increasing_id()).write.parquet(f"{work}/stretches")
    found = spark.read.parquet(f"{work}/stretches")
    meetings = (
        found.select("stretch", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
        .select("stretch", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
        .join(seeds, "seed")
        .select("stretch", "item", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )

    @F.arrow_udf("struct<start: int, n_words: int, n_same: int>")
    def overlap(doc: pa.Array, item: pa.Array, shift: pa.Array) -> pa.Array:
        rows = []
        for d, i, s in zip(doc, item, shift):
            best = best_overlap(d.values.to_numpy(), i.values.to_numpy(), s.as_py())
            rows.append(best and dict(zip(("start", "n_words", "n_same"), best)))
        return pa.array(rows, pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("n_same", pa.int32())]))

    # Of each stretch, only the words beside the item go on: a short item can meet a long stretch many times.
    sized = meetings.join(items.select("item", F.size("words").alias("n_item")), "item")
    low, high = F.greatest("shift", F.lit(0)), F.least(F.size("doc_words"), F.col("n_item") + F.col("shift"))
    beside = (
        sized.join(found.select("stretch", "doc_id", "first", F.col("words").alias("doc_words")), "stretch")
        .where(high - low >= F.least("n_item", F.lit(OVERLAP_WORDS)))
        .select("doc_id", "item", (F.col("first") + low).alias("first"), F.slice("doc_words", low + 1, high - low).alias("doc_words"), F.least("shift", F.lit(0)).alias("shift"))
    )
    both = beside.join(items.select("item", F.col("words").alias("item_words")), "item")
    once = overlap.asNondeterministic()  # else Spark calls it for the filter and again for the rows
    checked = both.select("doc_id", "item", "first", once("doc_words", "item_words", "shift").alias("o")).where("o is not null")
    best = F.max(F.struct(F.col("o.n_words"), F.col("o.n_same"), (-(F.col("first") + F.col("o.start"))).alias("before")))
    found = checked.groupBy("doc_id", "item").agg(best.alias("b")).join(items.select("item", "item_id"), "item")
    return found.select("doc_id", "item_id", (-F.col("b.before")).alias("first_word"), "b.n_words", "b.n_same")


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the items they share it with."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
