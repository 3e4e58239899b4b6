"""Score documents with a hashed maximum-entropy language model.

Tokens are words with A-Z in lower case, and one end token per text. The probability of a token is
factored into softmaxes over the words before it: one over `CLASSES` classes of words, and then down a
tree of the words of the class. A node of the tree has `OWN` outputs for words, the most frequent ones
nearest to the root, and the others lead to further nodes. A word's class follows from its last
letters, so unseen words have one too.

Features are the word before, the pair of words before, and the words two and three places back
alone (skips); below the root of a class, only the words one and two places back. Each is hashed to
one of `ROWS` rows of weights, in the trees together with the node. Training makes gradient updates
on the whole corpus. In each, all tasks add up how often every weight's output followed its feature
and how often the model expects it to; the sums don't depend on how the corpus is split. The step of a
weight is the log ratio of the two, shared among the features. Before the first update the model
expects the usual shares, so that one needs only counts.

Counts of words come from all training documents and grow with the corpus. Words are told apart
by 64-bit hashes. Words that make up at least 2^-20 of all tokens, at most 2^20 by that
definition, are in the trees, which are sent to every task. All others of a class share one output.
Each has a share of it by how often it followed the word before, smoothed with its share of all
occurrences; these counts are joined with the tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.llm.common import in_chunks, remainder, staged
from spokeshare.llm.words import TEXT_AT_ONCE, WordHasher, mixed, odd_numbers

#: Classes of words, and outputs of each node; the first of a class's root is for all words outside the tree.
CLASSES = OUTPUTS = 16
#: Outputs of a node that are for words; the others lead to further nodes.
OWN = 8
#: Kinds of features and hashed rows for each.
FEATURES, ROWS = 4, 1 << 14
#: Share of the log ratio that each feature takes in each gradient update.
STEPS = (0.4, 0.4)
#: Occurrences added to both counts of a weight, and to those after a word, as the usual shares have them.
DAMPING = 64.0
#: Bound of a weight, which keeps sums over the features within single precision.
MOST = 15.0
FREQUENT_SHARE = 2.0**-20
#: Bytes of text that training reads, and tokens that are computed, at a time.
TRAINING_TEXT, BATCH = 4 * TEXT_AT_ONCE, 1 << 17
#: Tokens for each task of training.
TOKENS_EACH = 6_000_000
END = np.uint64(0x5DEECE66D)
LETTER_FACTORS = odd_numbers(3, np.uint64, 301)
CLASS_FACTORS = odd_numbers(CLASSES, np.uint64, 302)
#: Sums travel in blocks of this many numbers.
BLOCK = 1 << 15


class Tokens(NamedTuple):
    """Tokens of many texts in order: hashes, classes, tokens per text (one more than words)."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


def tokens_of(texts: list[str | None], hasher: WordHasher) -> Tokens:
    words = hasher.find(texts)
    codes = np.frombuffer(words.text, np.uint8).astype(np.uint64)
    ending = np.zeros(len(words.starts), np.uint64)
    for k, factor in enumerate(LETTER_FACTORS):
        at = words.ends - 1 - k
        ending += np.where(at >= words.starts, codes[at], np.uint64(0)) * factor
    counts = words.counts + 1
    place = np.arange(len(words.starts)) + np.repeat(np.arange(len(texts)), words.counts)
    hashes, classes = np.full(counts.sum(), END, np.uint64), np.zeros(counts.sum(), np.int64)
    hashes[place] = words.hashes
    classes[place] = 1 + (mixed(ending) % np.uint64(CLASSES - 1)).astype(np.int64)
    return Tokens(hashes, classes, counts)


class Words(NamedTuple):
    """Trees of the frequent words: hashes in order with node and output of each; for every node the one
    above and its output there; and the usual shares of the classes and of each node's outputs.

    The first nodes are the roots of the classes.
    """

    own: np.ndarray
    starts: np.ndarray  # where the hashes with each value of the first 18 bits start
    node: np.ndarray
    output: np.ndarray
    above: np.ndarray
    branch: np.ndarray
    classes: np.ndarray
    outputs: np.ndarray

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token is in a tree, and where among the words."""
        if not len(self.own):
            return np.zeros(len(tokens.hashes), bool), np.zeros(len(tokens.hashes), np.int64)
        at = self.starts.take(tokens.hashes >> np.uint64(46))
        short = np.flatnonzero(self.own.take(at) < tokens.hashes)
        while len(short):
            at[short] += 1
            short = short[at[short] < len(self.own) - 1]
            short = short[self.own[at[short]] < tokens.hashes[short]]
        at = np.minimum(at, len(self.own) - 1)
        return self.own.take(at) == tokens.hashes, at


class Choices(NamedTuple):
    """Outputs chosen in one kind of softmax: for which tokens, at which nodes, rows of each feature, outputs."""

    token: np.ndarray
    node: np.ndarray
    rows: np.ndarray
    output: np.ndarray


def choices_of(words: Words, tokens: Tokens, known: np.ndarray, at: np.ndarray) -> tuple[Choices, Choices, Choices]:
    """The choices that lead to each token: of its class, at the root of the class, and at all nodes below.

    `known` and `at` tell where the tokens are among the words. Places before a text's start count as a word of their own.
    """
    n = len(tokens.hashes)
    position = np.arange(n) - np.repeat(np.cumsum(tokens.counts) - tokens.counts, tokens.counts)
    back = [np.where(position >= k, np.concatenate([np.zeros(k, np.uint64), tokens.hashes[: n - k]])[:n], np.uint64(0)) for k in (1, 2, 3)]
    values = (back[0], mixed(back[0] * np.uint64(3) + back[1]), back[1], back[2])
    node, output = tokens.classes.copy(), np.zeros(len(known), np.int64)
    node[known], output[known] = words.node[at[known]], words.output[at[known]]
    below, steps = np.flatnonzero(node >= CLASSES), [(np.zeros(0, np.int64),) * 3]
    while len(below):
        steps.append((below, node[below], output[below]))
        output[below], node[below] = words.branch[node[below]], words.above[node[below]]
        below = below[node[below] >= CLASSES]
    token, nodes, outputs = (np.concatenate(x) for x in zip(*steps, strict=True))
    every, factors = np.arange(len(known)), CLASS_FACTORS[tokens.classes]
    further = mixed(nodes.astype(np.uint64)) | np.uint64(1)
    return (
        Choices(every, tokens.classes, np.stack([(v >> np.uint64(50)).astype(np.int32) for v in values]), tokens.classes),
        Choices(every, tokens.classes, np.stack([(v * factors >> np.uint64(50)).astype(np.int32) for v in values]), output),
        Choices(token, nodes, np.stack([(v[token] * further >> np.uint64(50)).astype(np.int32) for v in back[:2]]), outputs),
    )


def odds(factors: np.ndarray, usual: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One softmax for each choice: the odds of every output, and their sum.

    `factors`, the exponentials of the weights, are FEATURES x ROWS x outputs; `usual` is the share of each output.
    """
    e = factors[0].take(rows[0], axis=0)
    for kind in range(1, len(rows)):
        e *= factors[kind].take(rows[kind], axis=0)
    e *= usual
    return e, e @ np.ones(e.shape[1], np.float32)


def parts_with_usual(words: Words, choices: Choices, which: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Parts of the choices, and the usual shares there."""
    for first in range(0, len(choices.node), BATCH):
        part = slice(first, first + BATCH)
        yield part, words.outputs.take(choices.node[part], axis=0) if which else words.classes


def add_chances(out: np.ndarray, rows: np.ndarray, odds: np.ndarray, total: np.ndarray) -> None:
    """Add each choice's chances of all outputs to its rows, in FEATURES x outputs x ROWS."""
    columns = np.empty((OUTPUTS, len(odds)))
    for first in range(0, len(odds), 1 << 11):  # few enough to stay in the processor's cache
        part = slice(first, first + (1 << 11))
        columns[:, part] = (odds[part] / total[part, None]).T
    for kind, own in enumerate(rows.astype(np.int64)):
        for output in range(OUTPUTS):
            out[kind, output] += np.bincount(own, columns[output], ROWS)


def actual_uses(words: Words, tokens: Tokens) -> np.ndarray:
    """5 x FEATURES x outputs x ROWS: uses of the weights of each kind of softmax, classes per row of the
    second, and the uses of the third by the usual shares."""
    choices, out = choices_of(words, tokens, *words.find(tokens)), np.zeros((5, FEATURES, OUTPUTS, ROWS))
    pairs = [(c.output, c.rows) for c in choices] + [(tokens.classes, choices[1].rows)]
    for which, (right, rows) in enumerate(pairs):
        for kind, own in enumerate(rows):
            out[which, kind] = np.bincount(right * ROWS + own, minlength=OUTPUTS * ROWS).reshape(OUTPUTS, ROWS)
    for part, usual in parts_with_usual(words, choices[2], 2):
        add_chances(out[4], choices[2].rows[:, part], usual, np.ones(len(usual), np.float32))
    return out


def expected_uses(words: Words, factors: np.ndarray, tokens: Tokens) -> np.ndarray:
    """3 x FEATURES x outputs x ROWS: how often the model expects each weight's output after its feature."""
    out = np.zeros((3, FEATURES, OUTPUTS, ROWS))
    for which, choices in enumerate(choices_of(words, tokens, *words.find(tokens))):
        for part, usual in parts_with_usual(words, choices, which):
            rows = choices.rows[:, part]
            add_chances(out[which], rows, *odds(factors[which], usual, rows))
    return out


def in_large_tasks(documents: DataFrame, tokens: int) -> DataFrame:
    """All rows, in no more tasks than their tokens or the session's cores call for.

    A task of training writes sums as large as the model, however little it reads, so that their number
    must not follow the number of files.
    """
    return documents.coalesce(max(documents.sparkSession.sparkContext.defaultParallelism, -(-tokens // TOKENS_EACH)))


def summed(documents: DataFrame, uses: Callable[[Tokens], np.ndarray], size: int) -> np.ndarray:
    """Add up `size` x FEATURES x outputs x ROWS uses over all rows of a column `text`."""
    shape = (size, FEATURES, OUTPUTS, ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sums = WordHasher(), np.zeros(shape)
        for batch in batches:
            for texts in in_chunks(batch, 0, TRAINING_TEXT):
                sums += uses(tokens_of(texts, hasher))
        blocks = sums.astype(np.float32).reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([b.tobytes() for b in blocks[used]], pa.binary())], ["block", "sums"])

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for part in parts:
            for block, values, tasks in part[["block", "sums", "tasks"]].itertuples(index=False):
                sums[block, tasks] = sums.get((block, tasks), 0) + np.frombuffer(values, np.float32)
        for (block, tasks), total in sums.items():
            yield pd.DataFrame([[block, total.tobytes(), tasks]], columns=["block", "sums", "tasks"])

    # First over every 64 tasks and then over all, so that no task reads a part from each of very many.
    parts = documents.select("text").mapInArrow(count, "block int, sums binary").withColumn("tasks", F.floor(F.spark_partition_id() / 64))
    schema = "block int, sums binary, tasks long"
    some = parts.repartition("block", "tasks").mapInPandas(add, schema)
    every = some.withColumn("tasks", F.lit(0).cast("long")).repartition("block").mapInPandas(add, schema)
    total = np.zeros(shape, np.float32).reshape(-1, BLOCK)
    for block, values, _ in every.collect():  # as many numbers as there are weights, whatever the corpus
        total[block] = np.frombuffer(values, np.float32)
    return total.reshape(shape)


def train(documents: DataFrame, words: Words) -> np.ndarray:
    """Exponentials of the weights of all softmaxes (3 x FEATURES x ROWS x outputs), from a pass per step over a column `text`."""
    broadcast = documents.sparkSession.sparkContext.broadcast
    known, classes, roots = broadcast(words), words.classes, words.outputs[:CLASSES]
    found = summed(documents, lambda tokens: actual_uses(known.value, tokens), 5)
    actual = found[:3]
    expected = np.stack([found[0].sum(axis=1)[:, None] * classes[:, None], np.einsum("co,kcr->kor", roots, found[3]), found[4]])
    added = DAMPING * np.stack([classes, classes @ roots, np.full(OUTPUTS, 1 / OUTPUTS)])[:, None, :, None]
    weights = np.zeros((3, FEATURES, ROWS, OUTPUTS), np.float32)
    for round_, step in enumerate(STEPS):
        if round_:
            model = broadcast(np.exp(weights))
            expected = summed(documents, lambda tokens, model=model: expected_uses(known.value, model.value, tokens), 3)
        weights = np.clip(weights + step * np.log((actual + added) / (expected + added)).swapaxes(2, 3), -MOST, MOST).astype(np.float32)
    return np.exp(weights)


def word_counts(documents: DataFrame) -> DataFrame:
    """word (hash), class, n: occurrences of each token in a column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in (b for b in batches if b.num_rows):
            found = []
            for texts in in_chunks(batch, 0, TEXT_AT_ONCE):
                tokens = tokens_of(texts, hasher)
                words, first, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
                found.append((words, tokens.classes[first], n))
            words, classes, n = (np.concatenate(x) for x in zip(*found, strict=True))
            distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
            total = np.bincount(which, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(total)], ["word", "class", "n"])

    return documents.select("text").mapInArrow(count, "word long, class int, n long").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


class Scorer(NamedTuple):
    """What every task needs: exponentials of the weights, the trees, and log10(count + 1) of the words in them."""

    factors: np.ndarray
    words: Words
    log_counts: np.ndarray

    def score(self, texts: list[str | None], hasher: WordHasher) -> tuple[np.ndarray, ...]:
        """For each text: tokens, frequent ones, their summed log10(count + 1), the softmaxes' part; and of
        all other tokens the hash, that of the word before, and the class."""
        tokens = tokens_of(texts, hasher)
        chances, (frequent, at) = np.zeros(len(tokens.classes)), self.words.find(tokens)
        for which, choices in enumerate(choices_of(self.words, tokens, frequent, at)):
            for part, usual in parts_with_usual(self.words, choices, which):
                e, total = odds(self.factors[which], usual, choices.rows[:, part])
                chosen = np.log(e[np.arange(len(e)), choices.output[part]] / total)
                if which < 2:
                    chances[part] += chosen
                else:
                    chances += np.bincount(choices.token[part], chosen, len(chances))
        logs = np.zeros(len(at))
        logs[frequent] = self.log_counts[at[frequent]]
        starts = np.cumsum(tokens.counts) - tokens.counts
        known, other = np.add.reduceat(frequent.astype(np.int64), starts), np.flatnonzero(~frequent)
        sums = np.add.reduceat(logs, starts), np.add.reduceat(chances / np.log(10), starts)
        # Before a text's first word comes an end, as the last token is one too.
        return tokens.counts, known, *sums, tokens.hashes[other], tokens.hashes[other - 1], tokens.classes[other]


def words_in(counts: DataFrame, least: float) -> tuple[Words, np.ndarray, np.ndarray]:
    """Trees of the words with at least `least` occurrences, those occurrences in the order of the hashes,
    and for each class the occurrences of its other words, each plus one, and one for an unseen word."""
    sizes = np.zeros((CLASSES, 2))
    for r in counts.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
        sizes[r["class"]] = r["tokens"], r["words"]
    frequent = counts.where(F.col("n") >= least).select("word", "class", "n").toArrow()
    word, of, n = (frequent.column(c).to_numpy() for c in ("word", "class", "n"))
    order = np.lexsort((word, -n, of))
    word, of, n = word[order].view(np.uint64), of[order], n[order]
    in_class = np.bincount(of, minlength=CLASSES)
    rest = sizes - np.stack([np.bincount(of, n, CLASSES), in_class], axis=1)
    # Words fill the nodes of their class in order, and nodes the outputs that lead to them. The root's first is taken.
    slot = np.arange(len(of)) - (np.cumsum(in_class) - in_class)[of] + 1
    more = in_class // OWN
    before = np.cumsum(more) - more
    below = np.repeat(np.arange(CLASSES), more)
    place = np.arange(len(below)) - before[below]

    def node_at(classes: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.where(places > 0, CLASSES - 1 + before[classes] + places, classes)

    above = np.concatenate([np.full(CLASSES, -1), node_at(below, place // (OUTPUTS - OWN))])
    branch = np.concatenate([np.zeros(CLASSES, np.int64), OWN + place % (OUTPUTS - OWN)])
    node, output = node_at(of, slot // OWN), slot % OWN
    occurrences = np.zeros((len(above), OUTPUTS))
    occurrences[node, output] = n
    occurrences[:CLASSES, 0] = rest[:, 0] + 1
    depth, up = np.zeros(len(above), np.int64), above
    while (up >= 0).any():
        depth += up >= 0
        up = np.where(up >= 0, above[up], -1)
    for level in range(depth.max(), 0, -1):
        at = np.flatnonzero(depth == level)
        occurrences[above[at], branch[at]] = occurrences[at].sum(axis=1)
    outputs = np.maximum(occurrences / occurrences.sum(axis=1, keepdims=True), 1e-11)
    classes = (sizes[:, 0] + 1) / (sizes[:, 0] + 1).sum()
    order = np.argsort(word)
    starts = np.searchsorted(word[order], np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
    starts = np.minimum(starts, max(len(word) - 1, 0)).astype(np.int32)
    words = Words(word[order], starts, node[order], output[order], above, branch, classes.astype(np.float32), outputs.astype(np.float32))
    return words, n[order], rest.sum(axis=1) + 1


def rare_words(found: DataFrame, counts: DataFrame, sizes: np.ndarray) -> DataFrame:
    """row, more (tokens seen in training), more_logs (their log10(count + 1)), shares (log10 shares of
    their classes' outputs for rare words), from a row per rare token: row, held_out, word, before, class.

    A pair of words counts from its second occurrence in training on, so that a text that was learned from
    gains nothing by pairs of its own.
    """
    context = ["before", "class"]
    pair = Window.partitionBy(*context, "word")
    again = (~F.col("held_out") & (F.row_number().over(pair.orderBy("held_out")) > 1)).cast("long")
    tokens = found.repartition(*context).withColumn("again", again)
    tokens = tokens.withColumn("together", F.sum("again").over(pair)).withColumn("after", F.sum("again").over(Window.partitionBy(*context)))
    n = F.coalesce("n", F.lit(0))
    usual = (n + 1) / F.element_at(F.lit(sizes.tolist()), F.col("class") + 1)
    share = (F.col("together") + DAMPING * usual) / (F.col("after") + DAMPING)
    return tokens.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(n + 1)).alias("more_logs"), F.sum(F.log10(share)).alias("shares")
    )


def scored(documents: DataFrame, held_out_part: int = 2) -> DataFrame:
    """Log10 probability of every whole text, by the model and by smoothed word counts.

    One row for each input row: doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (each token by its count plus one, over all), score
    (the model's). Learns from documents whose crc32(doc_id) modulo 7 is not `held_out_part`. A
    null or empty text is its end token alone. With nothing to learn from, all counts are zero.
    """
    rows = documents.select("doc_id", "text", (remainder(F.col("doc_id"), 7) == held_out_part).alias("held_out"))
    training = rows.where("not held_out")
    counts = staged(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, occurrences, sizes = words_in(counts, max(1.0, total * FREQUENT_SHARE))
    scorer = Scorer(train(in_large_tasks(training, total), words), words, np.log10(occurrences + 1.0))
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in (b for b in batches if b.num_rows):
            columns, rare, ends = [], [], [np.zeros(1, np.int64)]
            for texts in in_chunks(batch, 2, TEXT_AT_ONCE):
                n, known, logs, chances, *other = shared.value.score(texts, hasher)
                columns.append((n, known, logs, chances))
                rare.append(other)
                ends.append(n - known)
            n, known, logs, chances = (np.concatenate(c) for c in zip(*columns, strict=True))
            word, before, of = (np.concatenate(c) for c in zip(*rare, strict=True))
            tokens = pa.StructArray.from_arrays([pa.array(word.view(np.int64)), pa.array(before.view(np.int64)), pa.array(of.astype(np.int32))], ["word", "before", "class"])
            others = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(ends)), pa.int32()), tokens)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (n, known, logs, chances)), others], ["doc_id", "held_out", "n_tokens", "known", "logs", "chances", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, known long, logs double, chances double, rare array<struct<word: long, before: long, class: int>>"
    parts = staged(rows.select("doc_id", "held_out", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = rare_words(parts.select("row", "held_out", F.inline("rare")), counts, sizes)
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("chances") + F.coalesce("shares", F.lit(0.0))).alias("score"),
    )
