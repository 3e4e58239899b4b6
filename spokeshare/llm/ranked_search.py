"""Find the documents that fit each item best by the words they share, ranked by weighted counts.

Documents are dealt into shards, and each shard is a grid with a row for every word that items ask
for and a column for every document. A cell holds the impact of a word on a document. The grid is
kept as a k2-treap: a square with any impact is split into four, down to single cells, and each
square keeps the greatest impact in it; empty squares take no space.

An item descends along the rows of all its words together, over ranges of documents. The sum of the
greatest impacts bounds the score of every document in a range, so ranges are opened best first, and
the search ends when no range can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm.common import parts_of, staged
from spokeshare.operators.ranking import top_k_per_group

#: Everything between words, which are runs of ASCII letters and digits and of characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TEXT_AT_ONCE = 4 << 20
#: Bytes of item text that tasks hold at a time; more items take another pass.
ITEM_BYTES = 16 << 20
#: Impacts, and documents, in a shard.
IMPACTS_EACH = 2_000_000
DOCUMENTS_EACH = 1 << 16
#: Ranges that are opened together.
RANGES_AT_ONCE = 256
#: Weight of a document's length, in percent.
LENGTH_WEIGHT = 25
SET_BITS = np.array([bin(m).count("1") for m in range(16)])


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the text that each is in."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words = pc.list_flatten(lists)
    full = pc.not_equal(words, "")
    return words.filter(full), pc.list_parent_indices(lists).filter(full).to_numpy()


class Item(NamedTuple):
    """An item's distinct words, as numbers, and how often it has each."""

    item_id: int | None
    words: np.ndarray
    times: np.ndarray


def in_blocks(items: DataFrame) -> Iterator[tuple[pa.Array, list[Item]]]:
    """Distinct words of a bounded number of items, and those items."""
    ids, texts, size = [], [], 0

    def block() -> tuple[pa.Array, list[Item]]:
        words, item = words_of(pa.array(texts, pa.string()))
        encoded = words.dictionary_encode()
        edges = np.searchsorted(item, np.arange(len(ids) + 1))
        numbers = encoded.indices.to_numpy()
        return encoded.dictionary, [Item(i, *np.unique(numbers[a:b], return_counts=True)) for i, a, b in zip(ids, edges, edges[1:], strict=False)]

    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode("utf-8", "replace"))
        if size > ITEM_BYTES:
            yield block()
            ids, texts, size = [], [], 0
    if ids:
        yield block()


def matched(documents: DataFrame, wanted: pa.Array) -> DataFrame:
    """doc_id, n_words, and the wanted words of each whole text with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for part in (p for b in batches for p in parts_of(b, 1, TEXT_AT_ONCE)):
            words, text = words_of(part.column(1))
            number = pc.fill_null(pc.index_in(words, wanted), -1).to_numpy()
            found, times = np.unique(text[number >= 0] * len(wanted) + number[number >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(wanted)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (found % len(wanted), times)]
            length = pa.array(np.bincount(text, minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays([part.column(0), length, *lists], ["doc_id", "n_words", "words", "times"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, words array<int>, times array<int>")


def spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each bit of numbers below 2^32."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """The squares of a grid from the whole down to single cells, each with its greatest impact.

    `inside` tells which quarters of a square hold anything, and `first` where the squares of those
    stand. Square 0 is empty.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.depth = max(1, int(max(row.max(initial=0), column.max(initial=0))).bit_length())
        code = spread(row) << np.uint64(1) | spread(column)
        order = np.argsort(code)
        code, peak = code[order], impact[order]
        levels = [(np.zeros(len(code), np.int64), np.zeros(len(code), np.uint8), peak)]
        for _ in range(self.depth):
            start = np.flatnonzero(np.diff(code >> np.uint64(2), prepend=np.uint64(1 << 63)))
            quarter = np.left_shift(1, (code & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            peak = np.maximum.reduceat(peak, start) if len(start) else peak
            levels.append((start, np.bitwise_or.reduceat(quarter, start) if len(start) else quarter, peak))
            code = code[start] >> np.uint64(2)
        levels.reverse()
        below = np.cumsum([1 + len(levels[0][0]), *(len(f) for f, _, _ in levels[1:])])
        self.first = np.concatenate([[0], *(f + b for (f, _, _), b in zip(levels, below, strict=True))])
        self.inside = np.concatenate([np.zeros(1, np.uint8), *(m for _, m, _ in levels)])
        self.peak = np.concatenate([[0], *(p for _, _, p in levels)])

    def quarter(self, square: np.ndarray, which: np.ndarray) -> np.ndarray:
        inside = self.inside[square]
        place = self.first[square] + SET_BITS[inside & ((1 << which) - 1)]
        return np.where(inside >> which & 1, place, 0)


class Best(NamedTuple):
    """The best documents so far: scores from the greatest down, equal ones by doc_id."""

    score: np.ndarray
    doc_id: np.ndarray

    def joined(self, score: np.ndarray, doc_id: np.ndarray, k: int) -> Best:
        score, doc_id = np.concatenate([self.score, score]), np.concatenate([self.doc_id, doc_id])
        order = np.lexsort((doc_id, -score))[:k]
        return Best(score[order], doc_id[order])

    def beaten_by(self, bound: np.ndarray, least_id: np.ndarray, k: int) -> np.ndarray:
        """Whether documents with such a score and id would still get in."""
        if len(self.score) < k:
            return bound > 0
        return (bound > self.score[-1]) | ((bound == self.score[-1]) & (least_id < self.doc_id[-1]))


def search(treap: Treap, doc_ids: np.ndarray, row: np.ndarray, weight: np.ndarray, best: Best, k: int) -> Best:
    """Add a shard's documents to the best ones of an item with these rows and weights."""
    within = row < 1 << treap.depth  # rows beyond the grid are words that no document here has
    row, weight = row[within], weight[within]
    squares = np.full((1, len(row)), min(1, len(treap.peak) - 1))
    level, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), (treap.peak[squares] * weight).sum(axis=1)
    while True:
        use = best.beaten_by(bound, doc_ids[column], k)
        squares, level, column, bound = squares[use], level[use], column[use], bound[use]
        if not len(bound):
            return best
        at = np.argpartition(-bound, RANGES_AT_ONCE)[:RANGES_AT_ONCE] if len(bound) > RANGES_AT_ONCE else np.arange(len(bound))
        rest = np.ones(len(bound), bool)
        rest[at] = False
        shift = treap.depth - 1 - level[at]
        down = (row >> shift[:, None] & 1) * 2
        halves = np.concatenate([treap.quarter(squares[at], down + half) for half in (0, 1)])
        starts = np.concatenate([column[at], column[at] + (1 << shift)])
        bounds = (treap.peak[halves] * weight).sum(axis=1)
        levels = np.tile(level[at] + 1, 2)
        single = (levels == treap.depth) & (bounds > 0)
        best = best.joined(bounds[single], doc_ids[starts[single]], k)
        more = (levels < treap.depth) & (bounds > 0)
        squares, level = np.concatenate([squares[rest], halves[more]]), np.concatenate([level[rest], levels[more]])
        column, bound = np.concatenate([column[rest], starts[more]]), np.concatenate([bound[rest], bounds[more]])


class Corpus(NamedTuple):
    """Documents with any word, the words of all, and the weight of each wanted word."""

    documents: int
    words: int
    weight: np.ndarray


def corpus_of(rows: DataFrame, wanted: int) -> Corpus:
    n, total = rows.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = np.zeros(wanted, np.int64)
    for word, documents in rows.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        holding[word] = documents
    return Corpus(n, total, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in holding], np.int64))


def impacts(rows: pa.Table, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and impact of every wanted word in the documents."""
    lists, times = rows["words"].combine_chunks(), rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    column = pc.list_parent_indices(lists).to_numpy()
    lengths, which = np.unique(rows["n_words"].to_numpy(), return_inverse=True)
    share = np.array([LENGTH_WEIGHT * int(n) * corpus.documents // corpus.words for n in lengths], np.int64)
    norm = 100 - LENGTH_WEIGHT + share[which][column]
    return lists.flatten().to_numpy(), column, 1_000_000_000 * times // (1000 * times + 12 * norm)


def found_in(rows: DataFrame, items: list[Item], corpus: Corpus, k: int) -> DataFrame:
    """The best documents of every task for each item: item (its number), item_id, doc_id, score."""
    shared = rows.sparkSession.sparkContext.broadcast((items, corpus))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size, count = [], 0, 0
        for batch in (b.slice(at, DOCUMENTS_EACH // 8) for b in batches for at in range(0, b.num_rows, DOCUMENTS_EACH // 8)):
            held.append(batch)
            size, count = size + len(batch.column(2).flatten()), count + batch.num_rows
            if size > IMPACTS_EACH or count > DOCUMENTS_EACH:
                yield pa.Table.from_batches(held)
                held, size, count = [], 0, 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, corpus = shared.value
        best = [Best(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for shard in shards(batches):
            shard = shard.sort_by("doc_id")
            treap, doc_ids = Treap(*impacts(shard, corpus)), shard["doc_id"].to_numpy()
            best = [search(treap, doc_ids, item.words, corpus.weight[item.words] * item.times, b, k) for item, b in zip(items, best, strict=True)]
        for number, (item, b) in enumerate(zip(items, best, strict=True)):
            same = [pa.array([v] * len(b.score), t) for v, t in ((number, pa.int32()), (item.item_id, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*same, pa.array(b.doc_id), pa.array(b.score)], ["item", "item_id", "doc_id", "score"])

    return rows.where("doc_id is not null and size(words) > 0").mapInArrow(run, "item int, item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The `k` highest-scoring documents of each item: item_id, rank, doc_id, score.

    Words are compared with A-Z in lower case. A word weighs more the fewer documents hold it, and
    counts more the more often it occurs in a document and the shorter that is; an item's repeated
    words count each time. Only scores above 0 are returned, equal ones by ascending doc_id. Items
    or documents without words, null text included, have no rows. A document without doc_id counts
    for the weights but isn't returned. Rows that repeat an item_id or doc_id stand for themselves.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranked = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for wanted, block in in_blocks(items):
        if len(wanted):
            rows = staged(matched(texts, wanted), "matched")
            found = found_in(rows, block, corpus_of(rows, len(wanted)), k)
            best = top_k_per_group(found, ["item"], [F.desc("score"), F.asc("doc_id")], k, split_by=F.col("doc_id"))
            ranked = ranked.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return ranked
