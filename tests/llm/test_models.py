"""Held-out accuracy of the text models, and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from waitlens.llm import passage_quality, toxicity, word_language

ODD = [None, "", " \n ", "x", "😀" * 50, "word " * 30_000, "\x00\x01", "1 2 3 |||"]


def held_out(scored, spark, source, label):
    rows = scored.where("held_out").join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").select("predicted", F.col(label).alias("label")).collect()
    return np.array([r.predicted for r in rows]), np.array([r.label for r in rows])


def test_toxicity_on_held_out_documents(spark, sf001):
    scored = toxicity.toxicity_scores(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    predicted, label = held_out(scored, spark, sf001, "toxic")
    assert (predicted == label).mean() > 0.93
    assert predicted[label == 0].mean() < 0.02


def test_pairs_of_terms_matter():
    """Neither an insult nor a group is toxic alone; sentences are made up for the test."""
    rng = random.Random(3)
    filler = [f"word{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(1_200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.sample(filler, 12) + ["blockhead"] * insult + ["gardeners"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(insult and group))
    machine = toxicity.learn(texts[:800], labels[:800])
    right = (machine.scores(texts[800:]) >= 0.5) == np.array(labels[800:])
    assert right.mean() > 0.97
    both, one = machine.scores(["blockhead gardeners", "blockhead"])
    assert both > 0.8 and one < 0.3


def test_quality_on_held_out_documents(spark, sf001):
    predicted, label = held_out(passage_quality.quality_scores(spark, sf001), spark, sf001, "quality")
    assert (predicted == label).mean() > 0.95
    assert predicted[label == 1].mean() > 0.98


def test_attention_finds_the_bad_passage():
    """One shouted passage among many plain ones spoils a document; words are made up for the test."""
    rng = random.Random(4)
    passage = lambda: " ".join("".join(rng.choices("abcdefghi", k=5)) for _ in range(64))
    documents = [[passage() for _ in range(6)] for _ in range(500)]
    labels = [i % 2 for i in range(500)]
    for document, good in zip(documents, labels):
        if not good:
            document[rng.randrange(6)] = passage().upper()
    texts = [" ".join(d) for d in documents]
    model = passage_quality.learn(texts[:400], labels[:400])
    assert ((model.scores(texts[400:]) >= 0.5) == np.array(labels[400:])).mean() > 0.97


def test_languages_on_held_out_documents(spark, sf001):
    found = word_language.document_languages(spark, sf001).where("held_out")
    rows = found.join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("lang is not null").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_words_of_mixed_text():
    """Two invented languages with their own syllables."""
    rng = random.Random(5)
    word = {"a": lambda: "".join(rng.choices(["lo", "mi", "ra"], k=3)), "b": lambda: "".join(rng.choices(["st", "kur", "ek"], k=3))}
    texts = [" ".join(word[k]() for _ in range(60)) for k in "ab" * 40]
    model = word_language.learn(texts, ["a", "b"] * 40)
    mixed = [(word[k](), k) for k in "aaaaabbbbbbaaaa"]
    assert model.label_words(" ".join(w for w, _ in mixed)) == mixed


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(ODD)], "doc_id long, text string, score double")
    texts, labels = ["fine words here", "awful words here"] * 20, [0, 1] * 20
    for module in (toxicity, passage_quality):
        for model in (module.learn(texts, labels), module.learn([], []), module.learn(texts, [1] * 40)):
            scores = [r.s for r in docs.select(module.score(F.col("text"), model).alias("s")).collect()]
            assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
        assert docs.limit(0).select(module.score(F.col("text"), model)).count() == 0
    found = docs.select("doc_id", word_language.predict(F.col("text"), word_language.learn(["aa bb", "cc dd"], ["x", "y"])).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang == "und" for r in found] == [True, True, True, False, True, False, True, True]


def test_learning_from_tables_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (1, "a b", "en"), (2, None, None), (None, "c", "fr")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for frame in (labels, labels.limit(0)):
        assert len(toxicity.learn_from_labels(docs, frame).scores(["a"])) == 1
        assert len(passage_quality.learn_from_labels(docs, frame).scores(["a"])) == 1
    assert word_language.learn_from_documents(docs.limit(0)).languages_of(["a b", None])[0] == ["und", "und"]
