"""Ids of texts against the tokenizers' own libraries, and the archive's round trip."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm import id_archive, pieces
from waitlens.session import new_work_dir

TEXTS = [
    None, "", " ", "  two  spaces ", "\n\n x\ty\n", "Plain words, and more. Words", "▁▁a ▁", "a" * 40 + " " + "ab" * 5_000, "日本語 text 😀 ｆｕｌｌ é é",
    "<s> </s> <|endoftext|> <0x0A>", "don't I'M we'll x's. Foo.. bar,, _. 1. 2,", "İstanbul ΣΑΣ Straße ﬁ", "    indent\n        more", "!!====----", "nul\x00nul", "word " * 3_000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(1, "repeated id", "clash"), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")


def test_pieces_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces.model_path(None))
    rows = pieces.encode_documents(texts).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = model.encode(row.text or "")
        assert (row.piece_ids, row.piece_text) == (ids, model.decode(ids)), row.text


def test_pieces_take_one_pass_through_python(texts):
    """A second pass would need as many Python workers again, each with the whole table."""
    plan = pieces.encode_documents(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pieces_of_documents_equal_the_library(spark, sf0001):
    from sentencepiece import SentencePieceProcessor

    table = pieces.PieceTable(pieces.model_path(None))
    model = SentencePieceProcessor(model_file=pieces.model_path(None))
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect():
        assert np.frombuffer(table.encode(row.text), np.int32).tolist() == model.encode(row.text or "")


def test_archive_gives_back_every_id(spark, texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(id_archive, "DOCUMENTS_A_RANGE", 5)
    path = f"{new_work_dir(spark, 'archive-test')}/archive"
    id_archive.write_archive(texts, path)
    encode = Tokenizer.from_file(id_archive.tokenizer_path(None)).encode
    rows = id_archive.read_archive(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([None, 1, *range(len(TEXTS))], key=lambda i: -1 if i is None else i)
    want = {(i, zlib.crc32(np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for i, t in [*enumerate(TEXTS), (1, "repeated id"), (None, "no id")]}
    assert {(r.doc_id, zlib.crc32(r.ids)) for r in rows} == want
    start = 0
    for r in rows:
        assert (r.start, r.n_ids) == (start, len(r.ids) // 4)
        start += r.n_ids
    assert id_archive.read_document(spark, path, 5) == [*encode(TEXTS[5], add_special_tokens=False).ids, 2]
    assert id_archive.read_document(spark, path, 999) is None


def test_archived_ids_of_marks_and_special_tokens_equal_the_library():
    """Strings made up for the test."""
    from tokenizers import Tokenizer

    words = id_archive.WordIds(id_archive.tokenizer_path(None))
    encode = Tokenizer.from_file(id_archive.tokenizer_path(None)).encode
    odd = ["H\u0331", "T\u0308", "W\u030a", "J\u030c", "H\u0591\u0331", "<|ENDOFTEXT|>", "<|endoftext|>", "<|StartOfText|>x", "Aİ"]
    for text in [*odd, " ".join(odd), *(f"Some WORDS, {x}, {x}. And More {x}THE end." for x in odd)]:
        ids = np.frombuffer(words.encode(text, 2), "<u4").tolist()
        assert ids == [*encode(text, add_special_tokens=False).ids, 2], text


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_documents(empty).count() == 0
    path = f"{new_work_dir(spark, 'archive-test')}/archive"
    id_archive.write_archive(empty, path)
    assert id_archive.read_archive(spark, path).count() == 0


def test_digests_read_whole_texts(spark, sf0001):
    rows = pieces.piece_digests(spark, sf0001)
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    # Documents without doubled or odd characters decode to themselves.
    joined = rows.join(spark.read.parquet(f"{sf0001}/documents.parquet"), "doc_id")
    assert joined.where(F.sha2(F.coalesce("text", F.lit("")), 256) != F.col("decoded_sha256")).count() == 0
    assert os.environ["TOKENIZER_DIR"]
