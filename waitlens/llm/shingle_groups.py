"""Groups of documents that share most of their word shingles.

Two documents link if the Jaccard similarity of their sets of hashed shingles
reaches a percentage. Every link counts, so groups are exact; they are found
through a matrix of tokens by groups instead of comparing documents in pairs:

1. Equal sets are one set from here on.
2. Each set is cut by hash value into a few more parts than two linked sets can
   differ in, so linked sets have at least one part in common. Sets that share
   no part with another are done. Where few sets share a part, short outlines of
   them show which pairs differ in too much, and only the other pairs go on.
3. Sets that share parts are gathered around a leader, the one that shares
   most. Those that link with their leader form its group, the others the
   leader's rest.
4. For each group the union of its tokens is stored. How much of a set the
   union can cover bounds its similarity to every member, and only groups that
   pass are opened and compared member by member. Members of one group are
   connected already and never compared.

Unions and comparisons are rows of tables, spread by group and token, so a very
large group of copies is not gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.components import components
from waitlens.llm.membership import membership
from waitlens.llm.tables import read, store
from waitlens.llm.words import BASE, Words, blocks, mix, shingle_hashes
from waitlens.session import new_work_dir


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each whole text's runs of ``n`` words."""
    for run in blocks(texts):
        words = Words(run)
        for i in range(len(run)):
            yield np.unique(shingle_hashes(words.hashes[words.offsets[i] : words.offsets[i + 1]], n))


@lru_cache(maxsize=4096)
def _band(band: int, percent: int) -> tuple[int, int]:
    """Sizes from which and up to which sets are in a band: the larger is the smaller's largest partner."""
    low = 1 if band == 0 else _band(band - 1, percent)[1] + 1
    return low, low * 100 // percent


@lru_cache(maxsize=4096)
def _cuts(band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash values between the parts of a band's sets, and a salt for each part."""
    differ = 2 * _band(band, percent)[1] * (100 - percent) // (100 + percent)
    cuts = np.array([(i << 64) // (differ + 1) for i in range(1, differ + 1)], dtype=np.uint64)
    return cuts, mix(np.arange(differ + 1, dtype=np.uint64) + np.uint64((band + 1) << 32))


def part_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set. Sets with a similarity of at least ``percent`` have one in common.

    Partners are in the same band of sizes or the next, so a set is cut for
    both. Every differing token spoils one part, so a set with more filled parts
    than it can differ in from a partner has one in common with it. Other sets
    also give their lowest tokens, of which linked sets share one.
    """
    n = len(tokens)
    if not n:
        return tokens
    band, found = 0, []
    while _band(band, percent)[1] < n:
        band += 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
    for b in (band, band + 1):
        cuts, salts = _cuts(b, percent)
        at = np.concatenate([[0], np.searchsorted(tokens, cuts), [n]])
        full = at[1:] > at[:-1]
        found.append(mix(sums[at[1:]] - sums[at[:-1]] + salts)[full])
        largest = min(n * 100 // percent, _band(b, percent)[1])
        if full.sum() <= (n + largest) * (100 - percent) // (100 + percent):
            lowest = tokens[: n - (n * percent + 99) // 100 + 1]
            found.append(mix(lowest * np.uint64(BASE) + np.uint64(b)))
    return np.unique(np.concatenate(found))


def outline(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls on each place, in about as many places as there are tokens.

    A token that only one of two sets has changes one place, so sets differ in
    at least as many tokens as their outlines do in places.
    """
    places = 1 << max(6, (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(places - 1)).view(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays of uint64 as a column of lists of longs."""
    ends = np.cumsum([0] + [len(r) for r in rows], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)))


def _describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Of each document: the size of its set, a digest that equal sets share, its outline and its parts."""
    longs = pa.list_(pa.int64())
    kind = pa.struct([("n_shingles", pa.int64()), ("digest", pa.int64()), ("outline", longs), ("parts", longs)])

    @F.arrow_udf("struct<n_shingles: long, digest: long, outline: array<long>, parts: array<long>>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, outlines, parts = [], [], [], []
            for tokens in shingle_sets(batch.to_pylist(), n):
                sizes.append(len(tokens))
                digests.append(digest(tokens))
                outlines.append(outline(tokens))
                parts.append(part_signatures(tokens, percent))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), _lists(outlines), _lists(parts)]
            yield pa.StructArray.from_arrays(columns, fields=list(kind))

    return docs.select("doc_id", described(F.col("text")).alias("d")).select("doc_id", "d.*")


def digest(tokens: np.ndarray) -> int:
    """The same number for equal sets; 0 for the empty one."""
    if not len(tokens):
        return 0
    total = np.array([np.sum(mix(tokens ^ np.uint64(BASE))), len(tokens)], dtype=np.uint64)
    return int(mix(total[:1] + total[1:] * np.uint64(BASE)).view(np.int64)[0])


#: Bits of a part that are compared within a range of parts, and parts that a task packs at once.
KEY_BITS, PACKED_PARTS = 32, 1 << 21


def part_keys(parts: np.ndarray, range_bits: int) -> np.ndarray:
    """The leading bits of parts by which repeated ones are found, spread over 64 bits."""
    return mix(parts >> np.uint64(64 - range_bits - KEY_BITS))


def _repeated_keys(described: DataFrame, range_bits: int) -> DataFrame:
    """``key`` (see :func:`part_keys`) of every part that is in two sets or more.

    Parts travel without their sets, packed in ranges, as four bytes each. Copies
    in different tasks and parts that begin alike add keys that only one set has.
    """

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(parts) >> np.uint64(64 - range_bits - KEY_BITS))
        keys = keys[np.concatenate([[True] * min(2, len(keys)), keys[2:] != keys[:-2]])]  # two of each tell enough
        ranges, starts = np.unique(keys >> np.uint64(KEY_BITS), return_index=True)
        rows = [k.tobytes() for k in np.split(keys.astype(np.uint32), starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int64)), pa.array(rows, pa.binary())], names=["range", "keys"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, n = set(), [], 0
        for batch in batches:
            for row, one in enumerate(batch["digest"].to_pylist()):
                if one not in seen:
                    seen.add(one)
                    held.append(batch["parts"][row].values.to_numpy().view(np.uint64))
                    n += len(held[-1])
            if n >= PACKED_PARTS:
                yield packed(held)
                seen, held, n = set(), [], 0
        if n:
            yield packed(held)

    def repeated(group: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint32))
        twice = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.uint64)
        found = mix(twice | np.uint64(group["range"][0].as_py() << KEY_BITS))
        return pa.table({"key": pa.array(found.view(np.int64))})

    rows = described.select("digest", "parts").mapInArrow(pack, "range long, keys binary")
    return rows.groupBy("range").applyInArrow(repeated, "key long")


def _tokens_of(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``digest`` and ``tokens`` of the wanted sets (``doc_id``, ``digest``), from their documents' texts."""
    may_be = membership(wanted, "doc_id")

    @F.arrow_udf("struct<digest: long, tokens: array<long>>")
    def tokens(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("digest", pa.int64()), ("tokens", pa.list_(pa.int64()))])
        for ids, texts in batches:
            asked = may_be(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            found = shingle_sets(texts.filter(pa.array(asked)).to_pylist(), n)
            rows = [{"digest": digest(t), "tokens": t.view(np.int64)} if a and (t := next(found)) is not None else None for a in asked]
            yield pa.array(rows, kind)

    once = tokens.asNondeterministic()  # else Spark calls it for the filter and again for the rows
    found = docs.where("doc_id is not null").select(once("doc_id", "text").alias("t")).where("t is not null").select("t.*")
    return found.join(wanted.select("digest").distinct(), "digest").dropDuplicates(["digest"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of digests whose sets are similar enough."""
    left, right = sets.select(F.col("digest").alias("a"), F.col("tokens").alias("x")), sets.select(F.col("digest").alias("b"), F.col("tokens").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    return both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


#: Up to so many sets with a part in common are compared in pairs by their outlines.
FEW_SETS = 64


def _may_link(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of digests without those that by size or outline cannot be similar enough."""
    sets = described.select("digest", "n_shingles", "outline").dropDuplicates(["digest"])
    left, right = sets.toDF("a", "p", "x"), sets.toDF("b", "q", "y")
    places, most = F.least(F.size("x"), F.size("y")), F.greatest(F.size("x"), F.size("y"))

    def folded(name: str) -> Column:
        """An outline of twice as many places, laid in two."""
        upper = F.slice(name, places + 1, places)
        return F.zip_with(F.slice(name, F.lit(1), places), upper, lambda a, b: a.bitwiseXOR(F.coalesce(b, F.lit(0))))

    apart = F.aggregate(F.zip_with(folded("x"), folded("y"), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, one: n + one)
    alike = 100 * F.least("p", "q") >= percent * F.greatest("p", "q")
    close = (100 + percent) * apart <= (100 - percent) * (F.col("p") + F.col("q"))
    return pairs.join(left, "a").join(right, "b").where(alike & ((most > 2 * places) | close)).select("a", "b")


def _members(described: DataFrame, n: int, percent: int, work: str) -> DataFrame:
    """``part`` and ``digest`` for each part that different sets have in common, of ``n`` described documents.

    Of the parts that few sets share, each pair that may link gets one of its own instead.
    """
    range_bits = max(4, (n >> 10).bit_length())
    may_be = membership(store(_repeated_keys(described, range_bits), f"{work}/repeated"), "key")

    @F.arrow_udf("array<long>")
    def shared(parts: pa.Array) -> pa.Array:
        values, ends = parts.values.to_numpy()[parts.offsets[0].as_py() :], parts.offsets.to_numpy() - parts.offsets[0].as_py()
        held = may_be(part_keys(values[: ends[-1]].view(np.uint64), range_bits))
        upto = np.concatenate([[0], np.cumsum(held)])
        return pa.ListArray.from_arrays(upto[ends].astype(np.int32), pa.array(values[: ends[-1]][held]))

    found = store(described.select("digest", F.explode(shared(F.col("parts"))).alias("part")).distinct(), f"{work}/found")
    common = found.groupBy("part").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    members = store(found.join(common, "part"), f"{work}/common")
    few = members.where(F.col("sets") <= FEW_SETS).groupBy("part").agg(F.sort_array(F.collect_list("digest")).alias("of")).select("of").distinct()
    pairs = few.select("of", F.explode("of").alias("a")).select("a", F.explode("of").alias("b")).where("a < b").distinct()
    pairs = _may_link(pairs, described, percent).select(F.xxhash64("a", "b").alias("part"), F.explode(F.array("a", "b")).alias("digest"))
    return members.where(F.col("sets") > FEW_SETS).select("part", "digest").union(pairs)


def link_sets(sets: DataFrame, members: DataFrame, percent: int, work: str) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets.

    ``sets`` has ``digest`` and ``tokens``; ``members`` has ``part`` and
    ``digest`` for each part that sets have in common.
    """
    save = lambda df, name: store(df, f"{work}/{name}")
    # The leader of a part is the set that has most parts in common with others; a set follows the best leader of its parts.
    shares = members.groupBy("digest").agg(F.count(F.lit(1)).alias("shared"))
    ranked = members.join(shares, "digest").groupBy("part").agg(F.max(F.struct("shared", "digest")).alias("leader"))
    leaders = members.join(ranked, "part").groupBy("digest").agg(F.max("leader").getField("digest").alias("leader"))
    # How each set differs from its leader: tokens of its own, and those it lacks (with all bits flipped).
    centres = sets.select(F.col("digest").alias("leader"), F.col("tokens").alias("centre"))
    lacks = F.transform(F.array_except("centre", "tokens"), lambda t: F.bitwise_not(t))
    family = save(
        leaders.join(sets, "digest").join(centres, "leader").select(
            "digest", "leader", F.size("tokens").alias("size"), F.size("centre").alias("leader_size"), F.concat(F.array_except("tokens", "centre"), lacks).alias("apart")
        ),
        "family",
    )
    # Sets of sizes p and q that differ in d tokens have (p + q - d) / 2 in common and (p + q + d) / 2 in all.
    both = F.col("size") + F.col("leader_size")
    linked = 100 * (both - F.size("apart")) >= percent * (both + F.size("apart"))
    near = save(family.where(linked & (F.col("digest") != F.col("leader"))).select(F.col("digest").alias("a"), F.col("leader").alias("b")), "near")
    roots = components(near)
    grouped = save(
        family.select("digest", "leader", "size", linked.alias("core"))
        .join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        .select("digest", "leader", "size", "core", F.coalesce("component", "digest").alias("root"), F.xxhash64("leader", "core").alias("group")),
        "grouped",
    )

    by_part = members.join(grouped, "digest")
    groups_of_part = by_part.select("part", F.col("group").alias("other"), F.col("core").alias("other_core"), F.when(F.col("core"), F.col("root")).alias("other_root")).distinct()
    # A rest asks cores; between two of a kind, one side asks.
    asks = F.when(F.col("core") == F.col("other_core"), F.col("group") <= F.col("other")).otherwise(F.col("other_core"))
    asked = by_part.join(groups_of_part, "part").where(asks & (F.col("other_root").isNull() | (F.col("other_root") != F.col("root"))))
    asked = save(asked.select("digest", "group", "size", "other").distinct().withColumn("ask", 1 + F.monotonically_increasing_id()), "asked")

    # The matrix: in how many sets of a group each token is. One hash stands for group and token; if two are equal, a set counts as
    # better covered than it is, and its group is opened in vain.
    wanted = grouped.join(asked.select(F.col("other").alias("group")).distinct(), "group")
    matrix = wanted.join(sets, "digest").select("group", F.explode("tokens").alias("token")).groupBy(F.xxhash64("group", "token").alias("cell")).agg(F.count(F.lit(1)).alias("held"))
    smallest = wanted.groupBy(F.col("group").alias("other")).agg(F.min("size").alias("least"))
    # A set does not cover itself: asked about its own group (a negative number), it needs tokens that another member has.
    numbered = asked.select("digest", "other", F.when(F.col("group") == F.col("other"), -F.col("ask")).otherwise(F.col("ask")).alias("ask"))
    covered = (
        numbered.join(sets, "digest")
        .select("ask", "other", F.explode("tokens").alias("token"))
        .select("ask", F.xxhash64("other", "token").alias("cell"))
        .join(matrix, "cell")
        .where("ask > 0 or held > 1")
        .groupBy(F.abs("ask").alias("ask"))
        .agg(F.count(F.lit(1)).alias("covered"))
        .join(asked, "ask")
        .join(smallest, "other")
    )
    partner = F.greatest(F.col("least"), F.ceil(F.col("size") * percent / 100))
    passing = covered.where((100 + percent) * F.col("covered") >= percent * (F.col("size") + partner)).select("digest", "other")
    leader_of = grouped.select(F.col("group").alias("other"), F.col("leader").alias("other_leader")).distinct()
    passing = save(passing.join(grouped.select("digest", "leader", "root"), "digest").join(leader_of, "other"), "passing")

    # Opened groups of another leader: members that share a part with the set and are not connected with it yet.
    mine = passing.where("leader != other_leader").select("digest", "root", "other").join(members, "digest")
    theirs = by_part.select("part", F.col("group").alias("other"), F.col("digest").alias("b"), F.col("root").alias("b_root"))
    pairs = mine.join(theirs, ["part", "other"]).where("root != b_root").select(F.col("digest").alias("a"), "b")
    pairs = pairs.union(_family_pairs(passing.where("leader = other_leader"), grouped, family, percent))
    return near.union(_linked(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, percent))


def _family_pairs(passing: DataFrame, grouped: DataFrame, family: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link between sets of one leader, of which the first does not link with the leader.

    A set's deviations are the tokens by which it differs from the leader ``c``;
    with ``r = (100 - percent) / (100 + percent)``, sets link if they differ in
    at most ``r`` times the sum of their sizes. If ``x`` links with ``y`` but not
    with ``c``, they have over ``(1 - r) / 2`` of ``y``'s deviations in common, and
    all but ``r * (|x| + |y|)`` of ``x``'s. So they meet among the rarest of their
    deviations, which spares sets that only have the bulk of the family in common.
    """
    asking = passing.select("digest", "other", "root")
    opened = grouped.join(passing.select(F.col("other").alias("group")).distinct(), "group").select("digest", F.col("group").alias("other"), "root")
    # Two linked sets are about as far from the leader: their distances differ by at most what they may differ in.
    n, reach = F.size("apart"), F.floor(F.col("size") * (100 - percent) / percent)
    span = asking.join(family, "digest").groupBy("other").agg(F.min(n - reach).alias("low"), F.max(n + reach).alias("high"))
    opened = opened.join(family.select("digest", n.alias("n")), "digest").join(span, "other").where("n between low and high").select("digest", "other", "root")
    some = asking.select("digest").union(opened.select("digest")).distinct()
    deviations = some.join(family, "digest").select("digest", "leader", "size", F.size("apart").alias("n"), F.explode("apart").alias("token"))
    usual = deviations.groupBy("leader", "token").agg(F.count(F.lit(1)).alias("held")).where("held > 1")  # what one set has alone, no pair shares
    order = Window.partitionBy("digest").orderBy(F.col("held").desc(), "token")
    # Counted from the commonest one, so that deviations of one set alone need no row.
    ranked = deviations.join(usual, ["leader", "token"]).withColumn("rank", F.col("n") + 1 - F.row_number().over(order))
    asks_up_to = F.floor(F.col("size") * (100 - percent) / percent) + 1
    opens_up_to = F.col("n") - F.floor(F.col("n") * percent / (100 + percent))
    x = ranked.where(F.col("rank") <= asks_up_to).select("token", "digest").join(asking, "digest").select("token", "other", F.col("digest").alias("a"), F.col("root").alias("a_root"))
    y = ranked.where(F.col("rank") <= opens_up_to).select("token", "digest").join(opened, "digest").select("token", "other", F.col("digest").alias("b"), F.col("root").alias("b_root"))
    return x.join(y, ["token", "other"]).where("a_root != b_root").select("a", "b")


def group_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    A document's set holds its distinct runs of ``words`` words; with fewer
    words, the whole sequence. Documents link from ``percent`` of similarity on.
    ``component_id`` is the smallest ``doc_id`` reachable by links. Documents
    without words link with nothing, nor do those without an id, whose
    component is null.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "shingles")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The parts take much room and are only needed to find the members.
    with_parts = _describe(docs, words, percent).persist(StorageLevel.DISK_ONLY)
    described = store(with_parts.select("doc_id", "n_shingles", "digest"), f"{work}/described")
    some = described.where("doc_id is not null and n_shingles > 0")
    members = store(_members(with_parts.where("doc_id is not null and n_shingles > 0"), some.count(), percent, work), f"{work}/members")
    with_parts.unpersist(blocking=True)
    first = some.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    wanted = first.join(members.select("digest").distinct(), "digest")
    sets = store(_tokens_of(docs, store(wanted, f"{work}/wanted"), words), f"{work}/sets")
    links = link_sets(sets, members, percent, f"{work}/links")

    groups = components(links)
    joined = first.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    ids = joined.join(joined.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").select("digest", "component_id")
    return described.join(ids, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def shingle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, 90 percent alike."""
    return group_documents(read(spark, source_dir, "documents"), words=3, percent=90)
