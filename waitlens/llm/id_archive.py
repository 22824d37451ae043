"""Token ids of documents as small compressed files with random access.

Each document's ids (little-endian unsigned 32-bit integers, closed by an end
id) are one Zstandard frame of its own. Short frames compress badly alone, so
all share one dictionary trained on a bounded sample of serialised id arrays.

An archive is a folder of two Parquet tables, so any file system that Spark
writes can hold it and lost executors cost only their own tasks:

- ``dictionary``: one row, the dictionary's bytes and their SHA-256;
- ``shards``: rows of consecutive documents in ``doc_id`` order. ``payload``
  joins their frames, ``offsets[i]`` is where document ``i``'s begins, and
  ``dictionary_sha256`` names the dictionary that reads them.

Null texts count as empty: their ids are the end id alone. Rows with equal or
null ids are all kept; nulls come first.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.pieces import Memo
from waitlens.llm.samples import sample_rows
from waitlens.llm.tables import read
from waitlens.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Documents whose ids train the dictionary, and its size in bytes.
TRAINING_DOCUMENTS = 2_000
DICTIONARY_BYTES = 64 << 10
#: Chunks of text whose ids a Python worker remembers, at most twice as many.
REMEMBERED = 80_000
#: Bytes of such chunks and ids, without what Python adds to each, after which all are forgotten.
REMEMBERED_BYTES = 16 << 20
#: Compressed bytes and documents after which a shard row ends. Rows far below a megabyte are easy on the JVM's heap.
SHARD_BYTES = 128 << 10
SHARD_DOCUMENTS = 1_024
#: Ranges of doc_id, each sorted and packed by one task.
DOCUMENTS_A_RANGE = 20_000
MAX_RANGES = 8_192

SHARD_SCHEMA = (
    "range int, part int, start_in_range long, first_id long, last_id long, total_ids long, dictionary_sha256 string, "
    "doc_ids array<long>, n_ids array<long>, offsets array<long>, payload binary"
)


#: A full stop or comma that ends a word: the tokenizer takes it by itself, but after İ with the dot that its lower case leaves.
_STOP = re.compile(r"[.,](?<=[^\W_İ][.,])(?=\s|\Z)")
#: Letters whose lower case depends on context or is two characters.
_CONTEXT = re.compile("[Σİ]")
#: Marks that join a letter of A-Z or a-z to one character; not every such pair exists in both cases.
_MARK = re.compile("[\u0300-\u036f]")
#: How special tokens begin. They are told apart by case.
_SPECIAL = "<|"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if it is printable in Latin-1."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordIds:
    """Serialised ids of texts; each chunk between spaces is encoded once and then looked up.

    The tokenizer's words never span white space, so the ids of a text are those
    of its chunks. It finds special tokens, composes marks with their letters and
    then lower-cases; texts without either are lower-cased at once here, so that
    fewer chunks differ. Chunks of letters alone are one word each and go straight
    to its merging model.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(_byte_letters()))
        self.chunks = Memo(self.encode_chunk, REMEMBERED)
        self.held = 0  # bytes of the chunks encoded since they were last forgotten, and of their ids

    def encode_chunk(self, chunk: str) -> bytes:
        if chunk.isalpha() and (chunk.isascii() or unicodedata.is_normalized("NFC", chunk) and not _CONTEXT.search(chunk)):
            word = chunk.lower().encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.merge(word)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        data = array("I", ids).tobytes()
        self.held += len(chunk) + len(data)
        return data

    def encode(self, text: str | None, end_id: int) -> bytes:
        chunks: list[str] = []
        if text:
            plain = _SPECIAL not in text and (text.isascii() or not _MARK.search(text))
            data = text.encode("utf-8", "replace")
            text = (data.translate(_LOWER) if plain else data).decode()
            chunks = _STOP.sub(r" \g<0>", text).replace("\n", " ").split(" ")
            if not plain:
                chunks = [c.lower() if c.isascii() and _SPECIAL not in c else c for c in chunks]
        return b"".join(map(self.chunks.__getitem__, chunks)) + end_id.to_bytes(4, "little")


    def release(self) -> None:
        """Give memory back after a batch: Arrow keeps what it has freed, and long chunks make the memory of chunks large."""
        if self.held > REMEMBERED_BYTES:
            self.chunks.clear()
            self.chunks.older, self.held = {}, 0
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenizer_path(path: str | None) -> str:
    """``path``, or the tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def serialised_ids(text: Column, path: str | None, end_id: int) -> Column:
    @F.arrow_udf("binary")
    def id_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_ids(tokenizer_path(path))
        for batch in batches:
            yield pa.array([words.encode(x.as_py(), end_id) for x in batch], pa.binary())
            words.release()

    return id_bytes(text)


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary from sample arrays; their own tail where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archive(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    training_documents: int = TRAINING_DOCUMENTS,
) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into an archive at ``path``."""
    import zstandard

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total, low, high = docs.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    sample = sample_rows(docs, "doc_id", training_documents, total)
    trained = train_dictionary([r[0] for r in sample.select(serialised_ids(F.col("text"), tokenizer, end_id)).collect()])
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    @F.arrow_udf("binary")
    def frame(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_ids(tokenizer_path(tokenizer))
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained)).compress
        for batch in batches:
            yield pa.array([press(words.encode(x.as_py(), end_id)) for x in batch], pa.binary())
            words.release()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted frames of a range to shard rows."""
        keys: list = []
        frames: list[bytes] = []
        counts: list[int] = []
        at, part, size, before = None, 0, 0, 0

        def shard() -> pa.RecordBatch:
            known = [k for k in keys if k is not None]
            row = {
                "range": at, "part": part, "start_in_range": before, "first_id": known[0] if known else None, "last_id": known[-1] if known else None,
                "total_ids": sum(counts), "dictionary_sha256": name, "doc_ids": list(keys), "n_ids": list(counts),
                "offsets": np.cumsum([0] + [len(x) for x in frames]).tolist(), "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=shard_schema)

        for batch in batches:
            for r, key, data in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "frame"))):
                if frames and (r != at or size >= SHARD_BYTES or len(frames) >= SHARD_DOCUMENTS):
                    yield shard()
                    part, before = (part + 1, before + sum(counts)) if r == at else (0, 0)
                    keys.clear(), frames.clear(), counts.clear()
                    size = 0
                at = r
                keys.append(key)
                frames.append(data)
                counts.append(zstandard.frame_content_size(data) // 4)
                size += len(data)
        if frames:
            yield shard()

    lists = pa.list_(pa.int64())
    shard_schema = pa.schema([
        ("range", pa.int32()), ("part", pa.int32()), ("start_in_range", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("total_ids", pa.int64()),
        ("dictionary_sha256", pa.string()), ("doc_ids", lists), ("n_ids", lists), ("offsets", lists), ("payload", pa.binary()),
    ])
    cuts = range_cuts(docs, total, low, high)
    place = F.lit(0) if not cuts else F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("doc_id"))), F.lit(0))
    frames = docs.select("doc_id", frame(F.col("text")).alias("frame")).withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(place))
    (
        frames.repartition(len(cuts) + 1, "range")
        .sortWithinPartitions("range", F.col("doc_id").asc_nulls_first(), "frame")
        .mapInArrow(pack, SHARD_SCHEMA)
        .write.parquet(f"{path}/shards")
    )


def range_cuts(docs: DataFrame, total: int, low: int | None, high: int | None) -> list[int]:
    """Values of doc_id that cut the rows into ranges of about equal size."""
    n = min(MAX_RANGES, total // DOCUMENTS_A_RANGE + 1)
    if n < 2 or low == high:
        return []
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0]
    return sorted(set(cuts or []))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id``, ``start`` (ids before it), ``n_ids`` and ``ids`` (serialised)."""
    import zstandard

    name, trained = spark.read.parquet(f"{path}/dictionary").first()
    trained = bytes(trained)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained)).decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if row["dictionary_sha256"] != name:
                    raise ValueError(f"shard needs dictionary {row['dictionary_sha256']}, the archive has {name}")
                keys, counts, cuts, payload = row["doc_ids"], row["n_ids"], row["offsets"], row["payload"]
                starts = (row["start"] + np.cumsum([0, *counts])[:-1]).tolist()
                for j in range(0, len(keys), 512):
                    some = slice(j, j + 512)
                    ids = [expand(payload[a:b]) for a, b in zip(cuts[some], cuts[j + 1 :])][:512]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[some], pa.int64()), pa.array(starts[some], pa.int64()), pa.array(counts[some], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_ids", "ids"],
                    )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    # At most MAX_RANGES rows, so their running total is one small table for all tasks.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = shards.groupBy("range").agg(F.sum("total_ids").alias("ids"))
    starts = ranges.select("range", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(starts), "range").withColumn("start", F.col("before") + F.col("start_in_range"))
    return placed.mapInArrow(unpack, "doc_id long, start long, n_ids long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document: finds its shard by the id range, and expands its frame alone."""
    import zstandard

    held = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    cut = F.expr("substring(payload, int(offsets[at - 1]) + 1, int(offsets[at] - offsets[at - 1]))")
    found = held.withColumn("at", at).where("at > 0").select(cut).first()
    if found is None:
        return None
    trained = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained)).decompress(bytes(found[0]))
    return np.frombuffer(data, dtype="<u4").tolist()


def archived_id_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all documents, read them back, and give each one's place, length and checksum."""
    path = f"{new_work_dir(spark, 'id-archive')}/archive"
    write_archive(read(spark, source_dir, "documents"), path)
    return read_archive(spark, path).select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
