"""Ranked search, repeated passages and source divergence against brute force on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest

from spokeshare.llm import divergence, ranked_search, repeats
from tests.llm.conftest import prose

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SEARCHED = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
AUDITED = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def words(pattern, text):
    return Counter(pattern.findall((text or "").translate(ASCII_LOWER)))


def best_by_hand(documents, items, k):
    counts = [(i, words(SEARCHED, t)) for i, t in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        asked, scored = words(SEARCHED, text), []
        for doc_id, c in counts:
            norm = 75 + 25 * c.total() * n // total
            score = sum(m * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm)) for w, m in asked.items() if w in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


ITEMS = [(1, "One é 12, ABC abc abc"), (2, None), (3, " ?! "), (4, "nowhere"), (1, "one"), (None, "12 İΣ x")]


def test_search_equals_brute_force_on_odd_texts(spark, odd_documents, odd_rows):
    rng = random.Random(2)
    items = [*ITEMS, *((10 + i, prose(rng, 30, "abc")) for i in range(5)), (20, odd_rows[9][1])]
    found = ranked_search.best_documents(odd_documents, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert sorted(map(tuple, found.collect()), key=str) == best_by_hand([r[:2] for r in odd_rows], items, 4)


def test_search_of_many_shards_and_ties(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 30), "ab") for _ in range(300)] + ["aa bb ab"] * 200
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "aa bb"), (7, "aa bb")]
    items = [(i, prose(rng, 6, "ab")) for i in range(6)]
    found = ranked_search.best_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, found.collect()), key=str) == best_by_hand(rows, items, 20)


def test_search_without_documents_or_items(spark, odd_documents, no_documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.best_documents(no_documents, items).count() == 0
    assert ranked_search.best_documents(odd_documents, items.limit(0)).count() == 0


def test_treap_keeps_the_greatest_impact_of_each_square():
    rng = np.random.default_rng(1)
    cells = np.unique(rng.integers(0, 50 * 200, 700))
    row, column, impact = cells // 200, cells % 200, rng.integers(1, 1000, len(cells))
    treap = ranked_search.Treap(row, column, impact)
    assert treap.peak[1] == impact.max()
    for r, c, i in zip(row, column, impact, strict=True):
        square = np.array([1])
        for level in reversed(range(treap.depth)):
            square = treap.quarter(square, np.array([(r >> level & 1) * 2 + (c >> level & 1)]))
            inside = (row >> level == r >> level) & (column >> level == c >> level)
            assert treap.peak[square[0]] == impact[inside].max()
        assert treap.peak[square[0]] == i


def without_repeats_by_hand(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        out.append((len(text), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("length", [200, 20, 7])
def test_repeats_equal_brute_force(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abé ", k=rng.randint(length // 2, 3 * length))) for _ in range(6)]
    texts = [None, "", "x" * length * 4, "x" * length * 3, "ab" * length * 2]
    for _ in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdefgé ", k=rng.randint(1, length))) for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    texts += texts[10:13]
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), length)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found.collect()}
    assert got == dict(enumerate(without_repeats_by_hand(texts, length)))


def test_repeats_on_odd_rows(spark, odd_documents, odd_rows, no_documents):
    found = repeats.without_repeats(odd_documents).collect()
    want = dict(zip((r[0] for r in odd_rows), without_repeats_by_hand([r[1] for r in odd_rows], 200), strict=True))
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == want
    assert repeats.without_repeats(no_documents).count() == 0


def test_repeats_with_null_and_repeated_ids(spark):
    rng = random.Random(8)
    a, b = prose(rng, 100), prose(rng, 100)
    rows = [(None, a), (None, b), (1, a), (1, b[:150]), (1, a)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == sorted([(0, b""), (0, b.encode()), (1, b""), (1, b[:150].encode()), (1, b"")])


def test_very_long_text_is_read_in_pieces(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefgh", k=repeats.TEXT_AT_ONCE + 5000))
    copied = text[repeats.TEXT_AT_ONCE - 300 : repeats.TEXT_AT_ONCE + 300]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.without_repeats(spark.createDataFrame([(1, text), (2, "-" + copied + "-")], "doc_id long, text string")).collect()}
    assert found == {1: [(repeats.TEXT_AT_ONCE - 300, repeats.TEXT_AT_ONCE + 300)], 2: [(1, 601)]}


def divergence_by_hand(rows, least, top):
    counts, holding, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        found, group = words(AUDITED, text), (lang or "", source or "")
        groups.add(group)
        counts[group] += found
        holding[group[0]].update(found.keys())
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        own = {s: counts[lang, s] for a, s in groups if a == lang}
        whole = sum(own.values(), Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        share, usual = {s: shares(c) for s, c in own.items()}, shares(whole)
        for s, p in share.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s]
            terms = [(-apart(p[t], usual[t]), t.encode()) for t in kept if own[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [1, 3, 10])
def test_divergence_equals_brute_force(spark, odd_documents, odd_rows, least):
    found = divergence.source_divergence(odd_documents, least_documents=least, top=3)
    assert sorted(map(tuple, found.collect())) == sorted(divergence_by_hand([r[1:4] for r in odd_rows], least, 3))


def test_divergence_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr(divergence, "WORDS_EACH", 20)
    rng = random.Random(4)
    rows = [(prose(rng, 60, rng.choice(["abc", "abÉ", "ABd"])), rng.choice("xy"), rng.choice(["p", "q", "r", None])) for _ in range(200)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string").repartition(4))
    assert sorted(map(tuple, found.collect())) == sorted(divergence_by_hand(rows, 10, 10))


def memory_of_counting(texts):
    """Most bytes that Arrow holds besides the texts, and the occurrences found."""
    batch = pa.record_batch({"lang": ["x"] * len(texts), "source": ["p"] * len(texts), "text": texts})
    held = pa.total_allocated_bytes()
    n = sum(sum(part["n"].to_pylist()) for part in divergence.counted_in_parts(iter([batch])))
    return pa.default_memory_pool().max_memory() - held, n


def test_counting_words_needs_little_memory():
    letters = np.random.default_rng(6).choice(np.frombuffer(b"abcdefgh  ", np.uint8), (6000, 4000))
    texts = [row.tobytes().decode() for row in letters]
    # A new process, as Arrow keeps its highest use since the start.
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as new:
        most, n = new.submit(memory_of_counting, texts).result()
    assert n == sum(len(t.split()) for t in texts) and most < 150e6


def test_divergence_without_documents(no_documents):
    assert divergence.source_divergence(no_documents).count() == 0


def test_shares_are_exact_beyond_64_bits():
    count, total = np.array([10**14 + 7]), np.array([3 * 10**14 + 1])
    assert divergence.shares(count, total)[0] == 1 + 10**9 * int(count[0]) // int(total[0])
