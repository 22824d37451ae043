"""SentencePiece BPE: texts to ids and back, from a table of prefixes.

Byte-pair merging is defined as a long series of merges, but its result can be
read off a table. Every prefix of a text has exactly one possible last piece:
the one that ends there and can stand beside the last piece of what precedes
it. An automaton finds the pieces that end at each position, a memoised test
says whether two pieces can be neighbours (merging their joined characters
gives back the same two), and the ids are then recovered from the end of the
text backwards. No piece of these vocabularies has a space after another
character, so each word is a text of its own and words seen before are looked
up.

Null texts count as empty and have no ids. Texts are never cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.tables import read

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words and neighbour tests that a Python worker remembers; it then starts anew.
REMEMBERED = 200_000


class Memo(dict):
    """A dictionary that computes missing values and keeps those used lately, at most twice ``limit``."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceTable:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = len(model)
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.names = [name.replace(SPACE, " ") for name in names]
        self.scores = {self.names[i]: model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b""] * size
        for i in plain:
            self.surface[i] = self.names[i].encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.surface[model.unk_id()] = " ⁇ ".encode()
        self.known = {name for name in self.scores if len(name) == 1}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            if self.merges_to(self.names[i]):  # others never result from merging
                self.automaton.add_word(self.names[i], i)
        self.automaton.make_automaton()
        inner = any(" " in name.lstrip(" ") for name in self.scores)
        stop = "" if "\n" in self.known else "\n"
        self.words = re.compile(r"(?s).+" if inner else rf" *[^ {stop}]+| +|{stop or '(?!)'}")
        self.length = [len(name) for name in self.names]
        self.neighbours = Memo(lambda pair: self.can_stand(self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]))
        self.word_ids = Memo(lambda word: array("i", self.encode_word(word)).tobytes())

    def merges_to(self, name: str) -> bool:
        """Whether merging the characters of ``name`` ends with it; its last two parts go to ``halves``.

        Merging joins the best-scored neighbours first, and the first of equals.
        """
        parts, score = list(name), self.scores.get
        while len(parts) > 1:
            found = [(s, -i) for i in range(len(parts) - 1) if (s := score(parts[i] + parts[i + 1])) is not None]
            if not found:
                return False
            i = -max(found)[1]
            if len(parts) == 2:
                self.halves[name] = parts[0], parts[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return True

    def can_stand(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when the characters of both are merged together.

        Goes back in time at the seam: undoes whichever of the two pieces there was
        made last, and asks each time if they would have joined before that merge.
        """
        scores, halves = self.scores, self.halves
        floor, ties = float("-inf"), True  # the merge that ended this state, and if an equal one at the seam came first
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > floor or ties and joined == floor):
                return False
            from_left, from_right = halves.get(left), halves.get(right)
            if from_left and (not from_right or scores[left] < scores[right]):  # of equals, the right one is made last
                floor, ties, left = scores[left], False, from_left[1]
            elif from_right:
                floor, ties, right = scores[right], True, from_right[0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        if self.known.issuperset(word):
            return self._known_ids(word)
        run = ""
        for char in word:
            if char in self.known:
                run += char
                continue
            if run:
                ids += self._known_ids(run)
                run = ""
            ids += [self.byte_ids[b] for b in char.encode("utf-8", "replace")]
        return ids + (self._known_ids(run) if run else [])

    def _known_ids(self, word: str) -> list[int]:
        last, length, neighbours = [-1] * (len(word) + 1), self.length, self.neighbours  # last[i]: last piece of word[:i]
        for end, piece in self.automaton.iter(word):
            if last[end + 1] < 0:
                start = end + 1 - length[piece]
                if not start or (before := last[start]) >= 0 and neighbours[before << 32 | piece]:
                    last[end + 1] = piece
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        if SPACE in text:
            text = text.replace(SPACE, " ")
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(" " + text)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts in front goes."""
        return b"".join(map(self.surface.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _table(path: str) -> PieceTable:
    return PieceTable(path)


def model_path(path: str | None) -> str:
    """``path``, or the model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    """An array of lists from the ids of each text."""
    ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode(text: Column, path: str | None = None) -> Column:
    """Array of the ids of a text column (null: no ids)."""

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(model_path(path))
        for batch in batches:
            yield _lists([np.frombuffer(table.encode(x.as_py()), dtype=np.int32) for x in batch])

    return piece_ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """Text of an array of ids (null: empty)."""

    @F.arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(model_path(path))
        for batch in batches:
            yield pa.array([table.decode(x.as_py() or []) for x in batch], pa.string())

    return piece_text(ids)


def encode_documents(docs: DataFrame, path: str | None = None, ids: str = "piece_ids", text: str = "piece_text") -> DataFrame:
    """``docs`` with the columns ``ids`` (ids of the whole text) and ``text`` (those ids decoded).

    Both come from one pass through Python, so that half as many workers hold the table.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(model_path(path))
        for batch in batches:
            found = [np.frombuffer(table.encode(x.as_py()), dtype=np.int32) for x in batch]
            decoded = pa.array([table.decode(x.tolist()) for x in found], pa.string())
            yield pa.StructArray.from_arrays([_lists(found), decoded], names=["ids", "text"])

    return docs.withColumn(ids, both(F.col("text"))).withColumns({ids: F.col(ids)["ids"], text: F.col(ids)["text"]})


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("piece_text"), 256).alias("decoded_sha256"),
    )
