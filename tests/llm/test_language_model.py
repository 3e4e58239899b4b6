"""The language model against a plain one over dictionaries, on made-up texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeshare.llm import lm
from spokeshare.llm.words import WordHasher
from tests.llm.conftest import prose

END = None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    # One class has words at several depths of its tree: all that end alike are in it.
    words = sorted({prose(rng, 1, "abcdef") + "ing" for _ in range(90)}) + ["ab", "cd"]
    start = [f"{a} {b}" for a, b in zip(words[:5], words[5:10], strict=True)]
    return [" ".join(rng.choice(start) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 25))) for _ in range(120)]


def plain_model(texts, held_out, least):
    """Log10 probability of every text; features, nodes and outputs are told apart by names, not by rows."""
    hasher = WordHasher()
    class_of = {END: 0} | {w: int(lm.tokens_of([w], hasher).classes[0]) for t in texts for w in t.split()}
    order = {END: int(lm.END.view(np.int64))} | {w: int(lm.tokens_of([w], hasher).hashes[:1].view(np.int64)[0]) for w in class_of if w}
    tokens = [[*t.split(), END] for t in texts]
    learned = [own for own, held in zip(tokens, held_out, strict=True) if not held]
    counts = Counter(w for own in learned for w in own)
    by_class = defaultdict(list)
    for w in sorted(counts, key=lambda w: (-counts[w], order[w])):
        by_class[class_of[w]].append(w)
    sizes = [sum(counts[w] for w in by_class[c]) + 1 for c in range(lm.CLASSES)]
    classes = np.array(sizes) / sum(sizes)
    rest = {c: [w for w in by_class[c] if counts[w] < least] for c in range(lm.CLASSES)}

    path, masses = {}, defaultdict(lambda: np.zeros(lm.OUTPUTS))
    for c in range(lm.CLASSES):
        way, free = {}, [(c, 0)]  # nodes with the outputs that lead there, and outputs in the order of filling
        way[c, 0] = []
        masses[c, 0][0] = 1 + sum(counts[w] for w in rest[c])
        path[c] = [((c, 0), 0)]
        filled = 1
        for w in by_class[c]:
            if counts[w] < least:
                continue
            if filled == lm.OWN:
                node, filled = free.pop(0), 0
                for output in range(lm.OWN, lm.OUTPUTS):
                    child = (c, len(way))
                    way[child] = [*way[node], (node, output)]
                    free.append(child)
            path[w] = [*way[free[0]], (free[0], filled)]
            filled += 1
            for node, output in path[w]:
                masses[node][output] += counts[w]
    usual = {node: np.maximum(m, 1e-9) / m.sum() for node, m in masses.items()}
    roots = np.stack([usual[c, 0] for c in range(lm.CLASSES)])
    added = {"class": classes, "root": classes @ roots, "below": np.full(lm.OUTPUTS, 1 / lm.OUTPUTS)}

    def steps(own):
        for k, w in enumerate(own):
            back = [own[k - j] if k >= j else "<" for j in (1, 2, 3)]
            features = [("one", back[0]), ("pair", back[0], back[1]), ("second", back[1]), ("third", back[2])]
            choices = [("class", "class", class_of[w], features, classes)]
            for node, output in path.get(w, path[class_of[w]]):
                kind = "below" if node[1] else "root"
                choices.append((kind, node, output, features[::2] if node[1] else features, usual[node]))
            yield w, back[0], choices

    weights = defaultdict(lambda: np.zeros(lm.OUTPUTS))

    def chances(softmax, features, shares):
        e = shares * np.exp(sum(weights[softmax, f] for f in features))
        return e / e.sum()

    for step in lm.STEPS:
        actual, expected, kinds = defaultdict(lambda: np.zeros(lm.OUTPUTS)), defaultdict(lambda: np.zeros(lm.OUTPUTS)), {}
        for own in learned:
            for _, _, choices in steps(own):
                for kind, softmax, right, features, shares in choices:
                    for f in features:
                        kinds[softmax, f] = kind
                        actual[softmax, f][right] += 1
                        expected[softmax, f] += chances(softmax, features, shares)
        for (softmax, f), n in actual.items():
            more = lm.DAMPING * added[kinds[softmax, f]]
            weights[softmax, f] = np.clip(weights[softmax, f] + step * np.log((n + more) / (expected[softmax, f] + more)), -lm.MOST, lm.MOST)

    pairs = Counter((before, w) for own in learned for w, before, _ in steps(own) if counts[w] < least)
    after = Counter()
    for (before, w), n in pairs.items():
        after[before, class_of[w]] += n - 1

    def score(own):
        total = 0.0
        for w, before, choices in steps(own):
            total += sum(math.log10(chances(softmax, features, shares)[right]) for _, softmax, right, features, shares in choices)
            if w not in path:
                left = rest[class_of[w]]
                share = (counts[w] + 1) / (sum(counts[v] for v in left) + len(left) + 1)
                together = max(pairs[before, w] - 1, 0)
                total += math.log10((together + lm.DAMPING * share) / (after[before, class_of[w]] + lm.DAMPING))
        return total

    return [score(own) for own in tokens]


@pytest.mark.parametrize("share", [0.0, 0.01])
def test_scores_equal_a_plain_model_however_the_corpus_is_split(spark, texts, monkeypatch, share):
    monkeypatch.setattr(lm, "FREQUENT_SHARE", share)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    few, many = ({r.doc_id: r for r in lm.scored(documents.repartition(n, "doc_id")).collect()} for n in (1, 7))
    want = plain_model(texts, [few[i].held_out for i in range(len(texts))], max(1.0, few[0].train_tokens * share))
    # Rows of weights are shared by hash now and then, which moves a few scores a little.
    off = np.array([abs(few[i].score - w) / (1 + abs(w)) for i, w in enumerate(want)])
    assert np.median(off) < 0.002 and off.max() < 0.05
    assert [few[i].score for i in range(len(texts))] == pytest.approx([many[i].score for i in range(len(texts))], rel=1e-5)


def test_probabilities_of_all_words_sum_to_one(spark, texts):
    counts = lm.word_counts(spark.createDataFrame([(t,) for t in texts], "text string")).persist()
    words, occurrences, sizes = lm.words_in(counts, 8)
    factors = np.exp(np.random.default_rng(3).normal(0, 1, (2, lm.FEATURES, lm.ROWS, lm.OUTPUTS)).astype(np.float32))
    context = np.random.default_rng(4).integers(0, lm.ROWS, (lm.FEATURES, 1))
    known = {r.word: r for r in counts.collect()}
    assert {w: known[w].n for w in words.own.view(np.int64).tolist()} == dict(zip(words.own.view(np.int64).tolist(), occurrences, strict=True))

    def chances(which, usual, rows):
        e, total = lm.odds(factors[which], usual, rows)
        return e[0] / total[0]

    classes = chances(0, words.classes, context)
    nodes = [chances(1, words.outputs[k : k + 1], (context + k) % lm.ROWS) for k in range(len(words.above))]

    def reached(node):
        return classes[node] if node < lm.CLASSES else reached(words.above[node]) * nodes[words.above[node]][words.branch[node]]

    total = sum(reached(k) * nodes[k][output] for k, output in zip(words.node, words.output, strict=True))
    rare = [r for r in known.values() if r.n < 8]
    assert len(rare) > 5 and len(words.above) > lm.CLASSES + 5
    for c in range(lm.CLASSES):
        unseen = 1  # room for one word that training hasn't met
        total += reached(c) * nodes[c][0] * (sum(r.n + 1 for r in rare if r["class"] == c) + unseen) / sizes[c]
    assert total == pytest.approx(1.0, abs=1e-4)


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_every_word_depends_on_the_word_before(spark, monkeypatch, share):
    # 40 words of one class, equally frequent, each of which always follows the same word.
    monkeypatch.setattr(lm, "FREQUENT_SHARE", share)
    names = [f"{a}{b}" for a in "abcdefgh" for b in "klmno"]
    usual = [f"{w} {w}ring" for w in names]
    swapped = [f"{w} {v}ring" for w, v in zip(names, names[1:] + names[:1], strict=True)]
    rows = [(i, t) for i, t in enumerate(usual * 60 + swapped)]
    scores = {r.doc_id: r.score for r in lm.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = len(usual) * 60
    assert all(scores[k] > scores[first + k] + 0.1 for k in range(len(names)))


def test_training_tasks_do_not_follow_the_number_of_files(spark, texts, monkeypatch):
    tasks, summed = [], lm.summed

    def noted(documents, *rest):
        tasks.append(documents.rdd.getNumPartitions())
        return summed(documents, *rest)

    monkeypatch.setattr(lm, "summed", noted)
    cores = spark.sparkContext.defaultParallelism
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5 * cores)
    assert lm.scored(documents).count() == len(texts)
    assert tasks == [cores] * len(lm.STEPS)
