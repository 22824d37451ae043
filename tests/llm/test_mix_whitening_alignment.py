"""Source mixes, whitened embeddings and token alignments against plain computations."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from waitlens.llm import source_mix, token_alignment, whitening
from waitlens.session import new_work_dir

# ---- mixes ---------------------------------------------------------------------------


def highest_quotients(votes, seats, most):
    held = dict.fromkeys(votes, 0)
    for _ in range(seats):
        open_ = [p for p in sorted(votes) if held[p] < most[p]]
        if not open_:
            break
        held[max(open_, key=lambda p: votes[p] / (2 * held[p] + 1))] += 1
    return held


@pytest.mark.parametrize("seed", range(3))
def test_quotas_equal_the_plain_rule(spark, seed):
    rng = np.random.default_rng(seed)
    rows, want = [], {}
    for group in range(12):
        votes = {p: float(rng.choice([1, 1, 2, 7, 40, 900])) for p in range(rng.integers(1, 9))}
        most = {p: int(2 * v + 3) for p, v in votes.items()}
        seats = int(sum(votes.values()) * rng.choice([0.3, 1.0, 1.6]))
        rows += [(group, p, v, seats, most[p]) for p, v in votes.items()]
        want |= {(group, p): q for p, q in highest_quotients(votes, seats, most).items()}
    parties = spark.createDataFrame(rows, "g int, p int, votes double, seats long, most long")
    assert {(r.g, r.p): r.quota for r in source_mix.apportion(parties, ["g"], ["p"]).collect()} == want


def plain_targets(sizes, weights, total):
    """Share ``total`` by weight again and again until nothing is above twice its size."""
    full = set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        found = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if found[s] > 2 * sizes[s]}
        if not over:
            return found | {s: 2 * sizes[s] for s in full}
        full |= over


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, f"s{min(int(rng.exponential(2)), 6)}" if i % 11 else None, " ".join(["w"] * int(rng.integers(0, 400)))) for i in range(600)]
    rows += [(600, "s0", None), (601, "tiny", "one two"), (602, "empty", " \t\n"), (603, "s1", "w x " * 20_000), (None, "s2", "no id here"), (604, "s2", "twice " * 90), (604, "s2", "twice " * 90)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, size string").repartition(7)
    weights = {s: 1.0 + i % 3 for i, s in enumerate(sorted({r[1] for r in rows}, key=str))}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = source_mix.mix_sources(docs, table).collect()
    words = lambda t: len([w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w])
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter((i, s, words(t)) for i, s, t in rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
        assert r.taken == sum((p.end_word - p.first_word) * p.times for p in r.pieces)
    want = plain_targets(sizes, weights, 1.5 * sum(sizes.values()))
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] + 64 for s in sizes)
    again = source_mix.mix_sources(docs.repartition(2), table).collect()
    assert Counter(map(str, again)) == Counter(map(str, found))


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x y z"), (2, "b", "q")], "doc_id long, source string, text string")
    one = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert {r.doc_id: r.taken for r in source_mix.mix_sources(docs, one).collect()} == {1: 6, 2: 0}
    assert source_mix.mix_sources(docs.limit(0), one).count() == 0
    pieces = source_mix.mix_sources(docs, one).join(docs.drop("source"), "doc_id").where("doc_id = 1")
    assert [tuple(p) for p in pieces.select(source_mix.piece_texts(pieces.text, pieces.pieces)).first()[0]] == [("x y z", 2)]


# ---- whitening -----------------------------------------------------------------------


def test_whitened_rows_equal_the_eigenvectors(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(400, 12)) * np.geomspace(1, 0.02, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    good = np.concatenate([good, good[:1].repeat(50, 0)])
    bad = [None, [], [float("nan")] * 12, [None] + [0.5] * 11, [float("-inf")] + [0.5] * 11, [0.1, 0.2]]
    rows = [(i, v, 7) for i, v in enumerate(good.tolist())] + [(1_000 + i, v, 7) for i, v in enumerate(bad)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long").repartition(5)).collect()
    x = np.floor(1024 * good).astype(int) + 100_000
    n = len(x)
    far = n * x.astype(object) - x.sum(0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    white = (x - x.mean(0)) @ axes / np.sqrt(variances)
    assert len(found) == 8 * n
    signs = {}
    for r in found:
        want = white[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-7)
        assert (r.n, r.deviation) == (n, (far[r.vec_id] ** 2).sum())
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-8)
        assert r.identity_error < 1e-9


def test_vectors_of_little_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = [(i, [i / 8, 0.25, -i / 4]) for i in range(9)]  # all on one line
    rows = whitening.whiten(spark.createDataFrame(flat, schema)).collect()
    assert {r.component for r in rows} == {1} and rows[0].explained == pytest.approx(1)
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 1.0])], schema)).collect()
    assert [r.deviation for r in huge] == [None, None]


# ---- alignment -----------------------------------------------------------------------

TEXTS = [
    "Plain words, and more. Words", None, "", " ", "  two  spaces ", "a\n\nb\tc  \n", "日本語 text 😀 ｆｕｌｌ é é", "▁ is no space", "<s> </s> <|endoftext|> <0x0A> <unk>",
    "don't I'M we'll 12345 !!====----", "nul\x00nul", "x" * 5_000, "word " * 3_000, "Plain words, and more. Words", "antidisestablishmentarianism " * 700,
]


def plain_alignment(text):
    """Tokens by their libraries, groups and overlaps by comparing byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model, b_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_model.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, b_model.id_to_piece(i)) for i in b_model.encode(text))]
    if not text or {b"".join(x[1] for x in a), b"".join(x[1] for x in b)} != {(" " + text).encode()}:
        return None
    spans = []
    for tokens in (a, b):
        at, found = 0, []
        for i, data in tokens:
            found.append((at, at + len(data), i))
            at += len(data)
        spans.append(found)
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups, links, start = [], [], 0
    for cut in cuts:
        mine = [[(s, e, i) for s, e, i in side if start < e <= cut] for side in spans]
        groups.append("|".join(",".join(str(i) for _, _, i in side) for side in mine))
        links += [(x, y) for s, e, x in mine[0] for t, f, y in mine[1] if s < f and t < e]
        start = cut
    return len(a), len(b), groups, links


@pytest.mark.parametrize("at_once", [1 << 20, 10])
def test_alignment_equals_comparing_byte_ranges(spark, at_once, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_A_SLICE", 40)
    monkeypatch.setattr(token_alignment, "TEXT_AT_ONCE", at_once)
    texts = [t[:4_000] if t else t for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")], "doc_id long, text string, links string")
    work = new_work_dir(spark, "alignment-test")
    aligned = token_alignment.align_documents(docs)
    aligned.write.parquet(f"{work}/aligned")
    found = token_alignment.with_pair_counts(spark.read.parquet(f"{work}/aligned"), work).collect()
    plain = {i: plain_alignment(t or "") for i, t in [*enumerate(texts), (None, "no id")]}
    counts = Counter(link for x in plain.values() if x for link in x[3])
    top = defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    assert len(found) == len(plain)
    for r in found:
        got = (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
        if plain[r.doc_id] is None:
            assert got == (0, 0, 0, 0, "", 0, 0)
        else:
            n_a, n_b, groups, links = plain[r.doc_id]
            assert got == (n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links)), r.doc_id


def test_galloping_finds_ranks():
    rng = np.random.default_rng(0)
    for n, m in ((1, 1), (5, 9_000), (3_000, 3_000), (2_000, 70_000)):
        short, long = (np.unique(rng.integers(0, 90_000, k)) for k in (n, m))
        long = np.append(long[long < short[-1]], short[-1])
        assert (token_alignment.gallop(short, long) == np.searchsorted(long, short)).all()


def test_digest_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    groups = {r.doc_id: r.groups for r in token_alignment.align_documents(docs).collect()}
    digests = {r.doc_id: r.groups for r in token_alignment.align_documents(docs, digest=True).collect()}
    assert digests == {1: hashlib.sha256(groups[1].encode()).hexdigest(), 2: ""}
    assert token_alignment.align_documents(docs.limit(0)).count() == 0
