"""Aligns the tokens of two tokenizers by the bytes that they cover.

Vocabulary A is byte-level BPE and reads a space before the text, vocabulary B
is a SentencePiece model that puts one there itself. Both give lists of byte
offsets at which their tokens end. The shorter list drives a galloping search
in the longer: the step doubles until it passes the offset looked for, then a
binary search ends it. Offsets found in both lists cut the text into groups of
tokens that cover the same bytes; the ranks of the others tell which tokens of
the longer list overlap each token of the shorter.

How often two tokens are linked over the whole corpus tells which tokens stand
for each other. These counts are bounded by the vocabularies, not by the text;
they reach the tasks in slices of about ``PAIRS_A_SLICE``.

Texts that are null or empty, or whose tokens don't spell them exactly, have no
tokens: zeros and an empty string. Rows with equal or null ids are all kept. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.pieces import MODEL_FILE, SPACE
from waitlens.llm.tables import read, store
from waitlens.session import new_work_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
#: Where byte-level BPE splits a text before it merges.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Offsets that are searched for together, and the first step of the search.
STRIDE = 1_024
#: Characters of text that are aligned together; a longer text is aligned alone.
TEXT_AT_ONCE = 1 << 20
#: About how many pairs of tokens a task holds the counts of at once (13 bytes each).
PAIRS_A_SLICE = 2_000_000

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def _byte_letters() -> dict[str, int]:
    """The byte for which each letter stands in byte-level vocabularies: its own code if printable in Latin-1."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, encoding="utf-8") as file:
            found = json.load(file)
        special = {t["content"] for t in found["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in name): i for name, i in found["model"]["vocab"].items() if name not in special}
        self.a = Encoding("a", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(x) for x in ranks]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        if max(len(self.a_sizes), len(self.b_sizes)) > 1 << 16:
            raise ValueError("links hold 16 bits for each id")
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.written = {end: np.array([f"{i}{end}" for i in ids], "S6") for end in ",|;"}

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both; None if the tokens of either don't spell the text."""
        spaced = " " + text
        a, b = self.a.encode_ordinary(spaced), self.b.encode(text)
        data = spaced.encode()
        return (a, b) if b"".join(map(self.b_bytes.__getitem__, b)) == data == self.a.decode_bytes(a) else None


@lru_cache(maxsize=2)
def _pair(byte_level: str, pieces: str) -> TokenPair:
    return TokenPair(byte_level, pieces)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many values of ``long`` lie below each value of ``short``; both ascend."""
    ranks, low = np.empty(len(short), np.int64), 0
    for i in range(0, len(short), STRIDE):
        sought, step = short[i : i + STRIDE], STRIDE
        while low + step < len(long) and long[low + step] < sought[-1]:
            step *= 2
        ranks[i : i + STRIDE] = low + np.searchsorted(long[low : low + step + 1], sought)
        low = int(ranks[min(i + STRIDE, len(short)) - 1])
    return ranks


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two lists of token ends that close with the same offset.

    Returns the index pairs (short, long) of all overlaps, and those of the
    tokens that end together.
    """
    last = gallop(short, long)
    together = long[last] == short
    first = np.concatenate([[0], (last + together)[:-1]])
    n = last - first + 1
    from_short = np.repeat(np.arange(len(short)), n)
    from_long = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
    return from_short, from_long, np.flatnonzero(together), last[together]


def align(pair: TokenPair, texts: list[str | None]) -> list[tuple[int, int, int, int, bytes, bytes]]:
    """Per text: tokens of A and B, groups, links, the groups as text, and the links as 32-bit integers (A's id first)."""
    coded = [pair.encode(t) if t else None for t in texts]
    usable = [x for x in coded if x]
    if not usable:
        return [(0, 0, 0, 0, b"", b"")] * len(texts)
    a, b = (np.fromiter((i for x in usable for i in x[side]), np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    if len(a) <= len(b):
        link_a, link_b, group_a, group_b = overlaps(ends_a, ends_b)
    else:
        link_b, link_a, group_b, group_a = overlaps(ends_b, ends_a)
    links = (a[link_a] << 16 | b[link_b]).astype("<u4")

    # Each group is written as its ids of A, then those of B; a token's place is after all written before it.
    closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    closes_a[group_a] = closes_b[group_b] = True
    b_before = np.concatenate([[0], group_b + 1])[np.cumsum(closes_a) - closes_a]
    a_before = (group_a + 1)[np.cumsum(closes_b) - closes_b]
    written = np.empty(len(a) + len(b), "S6")
    written[np.arange(len(a)) + b_before] = np.where(closes_a, pair.written["|"][a], pair.written[","][a])
    written[np.arange(len(b)) + a_before] = np.where(closes_b, pair.written[";"][b], pair.written[","][b])

    found, at_a, at_b = [], 0, 0
    for ids in coded:
        if not ids:
            found.append((0, 0, 0, 0, b"", b""))
            continue
        to_a, to_b = at_a + len(ids[0]), at_b + len(ids[1])
        mine = slice(*np.searchsorted(link_a, [at_a, to_a]))
        groups = int(np.diff(np.searchsorted(group_a, [at_a, to_a]))[0])
        text = written[at_a + at_b : to_a + to_b].tobytes().replace(b"\0", b"")[:-1]
        found.append((to_a - at_a, to_b - at_b, groups, mine.stop - mine.start, text, links[mine].tobytes()))
        at_a, at_b = to_a, to_b
    return found


def _some(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in runs of about TEXT_AT_ONCE characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= TEXT_AT_ONCE:
            yield run
            run, size = [], 0
    yield run


def align_documents(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, digest: bool = False) -> DataFrame:
    """The aligned tokens of every document (``doc_id``, ``text``).

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and B that cover the same
    bytes; with ``digest``, its SHA-256 instead. ``links`` has an unsigned
    32-bit integer, A's id times 65,536 plus B's, for each overlap. Tokenizer
    files are found in the folder that TOKENIZER_DIR names unless given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), pieces or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        for batch in batches:
            at = 0
            for texts in _some(batch.column("text").to_pylist()):
                *counts, groups, links = zip(*align(pair, texts)) if texts else [()] * 6
                groups = [hashlib.sha256(x).hexdigest() if x and digest else x.decode() for x in groups]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at : at + len(texts)], *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
                )
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked ``pair``, its number of links ``n``, and whether it is its B id's most frequent (``best``)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    counts = aligned.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # One B id has at most as many pairs as A has ids.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFF)))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def _sums(known: np.ndarray, value: np.ndarray, best: np.ndarray):
    """A column function of links: how many are ``best``, and the total of their ``value``."""

    @F.arrow_udf("struct<best:long,total:long>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n_best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, links in enumerate(batch):
                links = np.frombuffer(links.as_py(), "<u4")
                at = np.searchsorted(known, links)
                at = at[known[at] == links]
                n_best[i], total[i] = np.count_nonzero(best[at]), value[at].sum()
            yield pa.StructArray.from_arrays([pa.array(n_best), pa.array(total)], names=["best", "total"])

    return look_up


def with_pair_counts(aligned: DataFrame, work: str) -> DataFrame:
    """``aligned`` (a written table) with ``n_best`` and ``count_sum`` instead of ``links``.

    ``n_best`` counts the links whose pair is the most frequent of its B id over
    all documents, ties included; ``count_sum`` adds up the counts of all links.
    ``work`` is a folder for tables in between.
    """
    counts = store(pair_counts(aligned), f"{work}/pairs")
    slices = counts.count() // PAIRS_A_SLICE + 1
    aligned = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).toArrow().sort_by("pair")
        # A pair that no text has closes the list, so that every search ends inside it.
        known = np.append(part["pair"].to_numpy().astype(np.uint32), np.uint32(0xFFFFFFFF))
        value = np.append(part["n"].to_numpy(), 0)
        best = np.append(part["best"].to_numpy().astype(bool), False)
        aligned = aligned.withColumn("_found", _sums(known, value, best)("links"))
        aligned = aligned.withColumns({"n_best": F.col("n_best") + F.col("_found.best"), "count_sum": F.col("count_sum") + F.col("_found.total")}).drop("_found")
        if i < slices - 1:
            aligned = store(aligned, f"{work}/{i}")
    return aligned.drop("links")


def alignment_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align all documents; counts of tokens, groups and links, and a digest of the groups."""
    work = new_work_dir(spark, "token-alignment")
    aligned = align_documents(read(spark, source_dir, "documents"), digest=True)
    return with_pair_counts(store(aligned, f"{work}/aligned"), work).withColumnRenamed("groups", "groups_sha256")
