"""Bounded samples of rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, never over twice as many, picked by a hash of ``key``.

    ``total`` is the row count of ``df`` if the caller knows it.
    """
    total = df.count() if total is None else total
    if total > rows:
        df = df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * rows / total))
    return df.limit(2 * rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], list[int], float]:
    """Texts and 0/1 labels of about ``rows`` documents of each class, and the share of 1 in all of ``labels``.

    Labels other than 0 and 1, and documents without text, are left out.
    Repeated texts count once.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = dict(labels.groupBy("label").count().collect())
    if not counts:
        return [], [], 0.5
    parts = [sample_rows(labels.where(F.col("label") == value), "doc_id", rows, n) for value, n in sorted(counts.items())]
    picked = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    picked = picked.groupBy("doc_id").agg(F.max("label").alias("label"))  # at most 4 * rows pairs of numbers
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "label").distinct()
    # distinct() may give rows in any order; the order decides how floats add up.
    pairs = sorted((r.text, r.label) for r in found.toLocalIterator())[: 4 * rows]
    return [t for t, _ in pairs], [v for _, v in pairs], counts.get(1, 0) / sum(counts.values())
