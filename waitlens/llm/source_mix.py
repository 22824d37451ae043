"""Mixes the documents of several sources to stated weights.

The mix is made of blocks of about equal numbers of words. Sainte-Laguë
apportionment deals them out: each goes to the source with the highest quotient
``votes / (2 * blocks won + 1)``. The same rule then shares a source's blocks
among its shards, which are runs of documents in an order given by a seed. In
each shard, every ``n``-th block from a seeded start is taken once more than
the others. A quota over the number of blocks repeats all of them, up to
``most`` times.

Shards are as many as the square root of the documents, so neither a shard nor
the table of shards becomes large, also where one source holds most rows.
Everything is a column expression, an aggregate or a window.

Null texts have no words. A null source is a source of its own. Documents of a
source without a weight are returned, but none of their words are taken. Rows
that are equal, or have no id, each get a result. An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.tables import read, store
from waitlens.session import new_work_dir

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARE, MOST = 1.5, 2
SEED = 11


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``sources`` (``weight``, ``source_size``) with ``target``: the words that the mix should take of each.

    All targets together are ``share`` times all sizes, by weight. None exceeds
    ``most`` times its source; what is over goes to the others by weight.
    """
    cap = F.col("source_size") * float(most)
    fills_at = F.when(F.col("weight") > 0, cap / F.col("weight")).otherwise(F.lit(0.0))
    by_fill = Window.orderBy("fills_at", "source_key")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    usable = F.when(F.col("weight") > 0, cap).otherwise(F.lit(0.0))
    level = (F.lit(share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.nullif(F.sum("weight").over(after), F.lit(0.0))
    found = sources.withColumn("cap", usable).withColumn("fills_at", fills_at).withColumn("level", level)
    # The first source that isn't full at its level sets the level of all the others.
    open_level = F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source_key", "level"))
    common = F.min(open_level).over(Window.partitionBy())["level"]
    return found.withColumn("target", F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap")))).drop("cap", "fills_at", "level")


def apportion(parties: DataFrame, group: list[str], party: list[str]) -> DataFrame:
    """``quota`` of each party: the seats of its group that it wins by the highest quotients.

    ``parties`` has ``votes``, ``seats`` (of the whole group) and ``most`` (that
    this party can hold). A party's quota lies near its fair share, so only the
    quotients around that are compared: about seven a party, however many seats.
    """
    of = Window.partitionBy(*group)
    fair = F.coalesce(F.col("votes") * F.col("seats") / F.nullif(F.sum("votes").over(of), F.lit(0.0)), F.lit(0.0))
    reach = 2 + F.coalesce(F.col("fair") * F.count(F.lit(1)).over(of) / F.nullif(F.col("seats"), F.lit(0)), F.lit(0.0))
    sure = F.least(F.greatest(F.ceil(F.col("fair") - F.col("reach")), F.lit(0)), F.col("most"))
    last = F.least(F.floor(F.col("fair") + F.col("reach")), F.col("most") - 1)
    known = parties.withColumn("fair", fair).withColumn("reach", reach).withColumn("sure", sure)
    known = known.withColumn("open_seats", F.col("seats") - F.sum("sure").over(of))
    tried = known.withColumn("held", F.explode_outer(F.when(last >= F.col("sure"), F.sequence("sure", last))))
    quotient = F.col("votes") / (2 * F.col("held") + 1)
    place = F.row_number().over(of.orderBy(quotient.desc_nulls_last(), *party))
    won = F.col("held").isNotNull() & (F.col("votes") > 0) & (F.col("place") <= F.col("open_seats"))
    quotas = tried.withColumn("place", place).groupBy(*dict.fromkeys(group + party)).agg((F.first("sure") + F.count_if(won)).alias("quota"))
    return parties.join(quotas, list(dict.fromkeys(group + party)))


def _edge(block: Column) -> Column:
    """The shard's word at which a block begins."""
    return F.floor(block * F.col("shard_words") / F.col("blocks"))


def _pieces() -> Column:
    """The word ranges of a document that the mix takes, from its place in the shard."""
    start, end, n = F.col("start"), F.col("start") + F.col("size"), F.col("blocks")
    block_of = lambda word: F.floor(((word + 1) * n - 1) / F.col("shard_words"))
    all_times, once_more = F.floor(F.col("quota") / n), F.col("quota") % n
    picked = lambda k: F.floor((k * once_more + F.col("offset")) / n)
    piece = lambda k: F.struct(
        (F.greatest(_edge(k), start) - start).alias("first_word"),
        (F.least(_edge(k + 1), end) - start).alias("end_word"),
        (all_times + picked(k + 1) - picked(k)).alias("times"),
    )
    pieces = F.filter(F.transform(F.sequence(block_of(start), block_of(end - 1)), piece), lambda p: p["times"] > 0)
    return F.when(F.col("size") > 0, pieces).otherwise(F.array().cast("array<struct<first_word:bigint,end_word:bigint,times:bigint>>"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = SHARE,
    most: int = MOST,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How often each part of each document enters a mix of all sources.

    ``weights`` has one row per ``source`` with its ``weight``. Returns
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words of the source in the mix), ``taken`` (words of the document in the
    mix, repeats counted) and ``pieces``: ranges of words and how many times
    each is taken. The same rows and seed give the same mix.
    """
    # A null source needs a key of its own, since nulls don't join.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key")
    work = new_work_dir(docs.sparkSession, "source-mix")
    sized = store(docs.select("doc_id", "source", key, word_count(F.col("text")).alias("size")), f"{work}/sizes")
    shards = max(1, math.isqrt(sized.count()))
    place = F.xxhash64("doc_id", "size", F.lit(seed))
    rows = sized.groupBy("doc_id", "source", "source_key", "size").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("shard", F.pmod(place, F.lit(shards))).withColumn("words", F.col("size") * F.col("copies"))

    cells = rows.groupBy("source_key", "shard").agg(F.sum("words").alias("shard_words"))
    cells = store(cells.withColumn("blocks", F.ceil(F.col("shard_words") / block_words)), f"{work}/shards")
    sources = cells.groupBy("source_key").agg(F.sum("shard_words").alias("source_size"), F.sum("blocks").alias("source_blocks"))
    weights = weights.select(key, F.col("weight").cast("double").alias("weight"))
    sources = source_targets(sources.join(weights, "source_key", "left").fillna(0.0, ["weight"]), share, most)
    votes = F.coalesce(F.col("target") * F.col("source_blocks") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    sources = sources.withColumn("votes", votes).withColumn("most", most * F.col("source_blocks"))
    sources = sources.withColumn("seats", F.round(F.sum("votes").over(Window.partitionBy())).cast("long"))
    quotas = store(apportion(sources, [], ["source_key"]).select("source_key", "source_size", "target", F.col("quota").alias("seats")), f"{work}/quotas")
    cells = cells.join(quotas, "source_key").withColumns({"votes": F.col("blocks").cast("double"), "most": most * F.col("blocks")})
    cells = apportion(cells, ["source_key"], ["shard"]).select("source_key", "shard", "shard_words", "blocks", "quota", "source_size", "target")

    earlier = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64("size", "doc_id", F.lit(seed + 1)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(cells, ["source_key", "shard"])
    placed = placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    placed = placed.withColumn("start", F.col("start") + F.col("copy") * F.col("size"))
    placed = placed.withColumn("offset", F.pmod(F.xxhash64("source_key", "shard", F.lit(seed)), F.greatest("blocks", F.lit(1))))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda sum_, p: sum_ + (p["end_word"] - p["first_word"]) * p["times"])
    return placed.withColumn("pieces", _pieces()).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "pieces")


def piece_texts(text: Column, pieces: Column) -> Column:
    """The words of each piece, joined by spaces, with how many times the mix holds them."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    cut = lambda p: F.struct(F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), (p["end_word"] - p["first_word"]).cast("int")), " ").alias("text"), p["times"].alias("times"))
    return F.transform(pieces, cut)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, mixed to weights of 3, 1 and 2 in turn over the sources in order of name, null last."""
    docs = read(spark, source_dir, "documents")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = docs.select("source").distinct().withColumn("weight", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), turn + 1))
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken")
