"""Lexical search, similar documents and hard negatives against brute force, on small tables made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardlake.llm import hard_negatives, jaccard_join, lexical_search

LOWER = str.maketrans(lexical_search.UPPER, lexical_search.LOWER)
SCHEMA = "doc_id long, text string, n long, id long, part string, shard string, term string, digest string"


def documents(spark, rows):
    """Documents with columns named like those that operators add."""
    return spark.createDataFrame([(i, t, 1, 2, "p", "s", "t", "d") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Near copies at every distance around the limit, short texts, nulls, repeated rows and one long text."""
    choose = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Straße", "ÉTÉ", "naïve", "日本語"]
    rows = []
    for family in range(12):
        base = choose.choices(words, k=choose.choice([4, 11, 12, 15, 40, 90, 200]))
        for copy in range(10):
            changed = list(base)
            for _ in range(choose.randrange(4)):
                changed[choose.randrange(len(changed))] = choose.choice(words)
            rows.append((len(rows) + 1, " ".join(changed + choose.choices(words, k=choose.randrange(3)))))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "one two"), (None, rows[0][1]), (None, "alone here now"), rows[3], rows[3]]
    return rows + [(906, "-- !! ."), (907, " ".join(choose.choices(words, k=30_000)))]


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 150])
def test_similar_documents(spark, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    sets = []
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append((i, {" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()))
    component = list(range(len(sets)))
    for a, (_, one) in enumerate(sets):
        for b, (_, two) in enumerate(sets[:a]):
            if one and 100 * len(one & two) >= 90 * len(one | two):
                component = [component[b] if c == component[a] else c for c in component]
    ids = {c: min((i for (i, _), d in zip(sets, component) if c == d and i is not None), default=None) for c in component}
    expected = Counter((i, len(s), ids[c]) for (i, s), c in zip(sets, component))
    assert Counter(map(tuple, jaccard_join.similar_documents(documents(spark, texts)).collect())) == expected
    assert len(set(ids.values())) > 30


def test_no_similar_documents(spark):
    assert jaccard_join.similar_documents(documents(spark, [])).count() == 0


def test_parity_sketches_of_linked_sets_meet():
    choose = np.random.default_rng(3)
    for size in (10, 14, 20, 60, 700) * 5:
        common = choose.integers(0, 2**63, size, dtype=np.uint64)
        apart = size // 10
        one, two = (dict(jaccard_join.band_sketches(s, 90, 100)) for s in (common[apart // 2 :], common[: size - (apart - apart // 2)]))
        band = min(max(one), max(two))  # the one that the smaller set is in
        differ = np.bitwise_count(one[band] ^ two[band]).tolist()
        assert sum(differ) <= apart < len(differ)
        assert any(all(sum((differ * 2)[i : i + n]) < n for n in range(1, len(differ) + 1)) for i in range(len(differ)))


@pytest.fixture
def small_steps(monkeypatch):
    """Blocks, shards, steps and groups so small that each search meets several."""
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", 2000)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 3)
    monkeypatch.setattr(lexical_search, "QUERIES", 3)


def test_lexical_search(spark, texts, small_steps):
    queries = [(1, "w1 w2 w3 W1, straSSe Straße"), (2, None), (3, "unknown words"), (4, "été ÉTÉ 日本語"), (5, " ".join(f"w{i}" for i in range(90))), (1, "w7"), (6, "w8 w9"), (6, "w8 w9")]
    terms = re.compile(lexical_search.TERM)
    docs = [(i, Counter(terms.findall((t or "").translate(LOWER)))) for i, t in texts]
    docs = [(i, c, c.total()) for i, c in docs if c]
    count, length, df = len(docs), sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    expected = Counter()
    for item, text in set(queries):
        scores = []
        for i, held, n in docs:
            norm = 25 + 75 * n * count // length
            parts = [(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))), held[t]) for t in terms.findall((text or "").translate(LOWER)) if t in held]
            scores.append((-sum(w * (10**9 * tf // (1000 * tf + 8 * norm)) for w, tf in parts), i is None, i))
        expected.update((item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:10]) if s < 0)
    found = lexical_search.search(lexical_search.build_index(documents(spark, texts)), spark.createDataFrame(queries, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == expected
    assert expected.total() > 30


def test_nothing_to_search(spark, texts):
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(documents(spark, [])), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(documents(spark, texts)), queries.limit(0)).count() == 0


def test_packed_numbers():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 2**34], np.int64)
    packed, widths = lexical_search.pack_numbers(values)
    assert (lexical_search.unpack_numbers(packed) == values).all() and widths.sum() == len(packed)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    choose = random.Random(2)
    rows = [(i, choose.randrange(3), [choose.choice([-0.3, -0.004, 0.0, 0.1, 0.5, 1.0, 2.7]) for _ in range(11)]) for i in range(300)]
    rows += [rows[0], rows[8], (300, 1, None), (301, None, [1.0] * 11), (302, 1, [None] * 11), (310, 1, [float("nan")] * 11), (None, 1, [1.0] * 11), (320, 2, [3.0]), (330, 1, [])]
    vectors = spark.createDataFrame([(*r, 1, "w") for r in rows], "vec_id long, label int, embedding array<float>, rank int, wanted string")
    used = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (11 - len(v))) for i, label, v in rows if None not in (i, label, v) and all(x is not None and x == x for x in v)}
    expected = set()
    for a in (i for i in used if i % 10 == 0):
        scores = sorted((-sum(x * y for x, y in zip(used[a][1], v)), i) for i, (_, v) in used.items() if i != a)
        for p, positive in [s for s in scores if used[s[1]][0] == used[a][0]][:5]:
            near = [s for s in scores if used[s[1]][0] != used[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            expected |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(near)}
    found = hard_negatives.mine_hard_negatives(vectors, is_anchor=lambda i: i % 10 == 0).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), is_anchor=lambda i: i % 10 == 0).count() == 0
