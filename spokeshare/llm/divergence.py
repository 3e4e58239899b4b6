"""Audit how much the sources of each language differ in the words they use.

Counting runs in Arrow's compute functions: texts are lower-cased and split by a pattern, words are
encoded by a dictionary, and hash aggregates count them per source, first by document. Spark merges
these partial counts. The merged words of a language are dealt into shards of bounded size, and
each shard holds its words' counts for all sources as columns, from which it computes its part of
every divergence. All arithmetic is in whole numbers, so the result doesn't depend on the order or
number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.llm.common import parts_of, staged

#: Everything between words, which are runs of ASCII letters and of characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text whose words are counted together; counting takes some 13 times as much memory.
TEXT_AT_ONCE = 4 << 20
#: Words in a shard, and cells (words times sources) that are computed together.
WORDS_EACH = 50_000
CELLS_AT_ONCE = 1 << 20
SHARES = 1_000_000_000


def counted(part: pa.RecordBatch) -> pa.Table:
    """Occurrences of each word and documents that hold it: lang, source, term, n, docs."""
    words = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), BETWEEN_WORDS)
    flat, document = pc.list_flatten(words), pc.list_parent_indices(words)
    full = pc.not_equal(flat, "")
    encoded = flat.filter(full).dictionary_encode()
    in_documents = pa.table({"document": document.filter(full), "term": encoded.indices}).group_by(["document", "term"]).aggregate([([], "count_all")])
    # A number for each pair of language and source.
    langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    group = pc.add(pc.multiply(langs.indices.cast(pa.int64()), len(sources.dictionary)), sources.indices.cast(pa.int64()))
    owned = pa.table({"group": group.take(in_documents["document"]), "term": in_documents["term"], "n": in_documents["count_all"]})
    found = owned.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
    lang = langs.dictionary.take(pc.divide(found["group"], len(sources.dictionary)))
    source = sources.dictionary.take(pc.subtract(found["group"], pc.multiply(pc.divide(found["group"], len(sources.dictionary)), len(sources.dictionary))))
    return pa.table({"lang": lang, "source": source, "term": encoded.dictionary.take(found["term"]), "n": found["n_sum"], "docs": found["n_count"]})


def counted_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for parts of bounded size, so that memory doesn't grow with a batch."""
    for batch in batches:
        for part in parts_of(batch, 2, TEXT_AT_ONCE):
            yield from counted(part).to_batches()


def word_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n, docs over all whole texts."""
    partial = documents.select("lang", "source", "text").mapInArrow(counted_in_parts, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total), exactly, for count <= total."""
    value, rest = np.zeros_like(count), count
    for _ in range(3):
        value = value * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return 1 + value


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shard_divergences(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What the words of one shard add to each pair of sources, and the words that mark each source most.

    `terms` holds term and, per source that has it, a struct of source and n; `groups` holds all
    sources of the language with their total, and the language's number of kept words.
    """
    groups = groups.sort_by("source")
    lang, names, totals, kept = groups["lang"][0].as_py(), groups["source"].to_pylist(), groups["total"].to_numpy(), groups["kept"][0].as_py()
    pairs, marks = np.zeros((len(names), len(names)), np.int64), []
    terms = terms.sort_by("term")
    step = max(1, CELLS_AT_ONCE // len(names))
    for at in range(0, terms.num_rows, step):
        block = terms.slice(at, step).combine_chunks()
        lists = block["counts"].combine_chunks()
        cells = lists.flatten()
        count = np.zeros((block.num_rows, len(names)), np.int64)
        row = pc.list_parent_indices(lists).to_numpy()
        count[row, pc.index_in(cells.field("source"), groups["source"].combine_chunks()).to_numpy()] = cells.field("n").to_numpy()
        own = shares(count + 2, totals + 2 * kept)
        whole = shares(count.sum(axis=1) + 2, totals.sum() + 2 * kept)
        for k in range(len(names)):
            pairs[k] += difference(own[:, k : k + 1], own).sum(axis=0)
            typical = np.flatnonzero((count[:, k] > 0) & (own[:, k] > whole))
            value = difference(own[typical, k], whole[typical])
            best = np.argsort(-value, kind="stable")[:top]
            marks += [(names[k], "term", block["term"][int(t)].as_py(), int(v)) for t, v in zip(typical[best], value[best], strict=True)]
    rows = [(a, "pair", b, int(pairs[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j] + marks
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.table([pa.array([lang] * len(rows), pa.string()), *(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Divergence between the sources of each language, and the words that mark each source.

    Returns lang, source, part, item, value, rank. Part `pair` has a row for each other source of
    the language; part `term` has up to `top` words that the source uses more than its language does.
    Words are kept in languages where at least `least_documents` documents hold them. A share of a
    word is in billionths, with two occurrences added to each count; its part of a divergence is the
    squared difference of two shares over their sum. Ranks go from the greatest value down, equal
    ones by the item's bytes. Null text, lang and source count as ''. A language without kept words
    has zero divergences; one source alone has no pairs.
    """
    known = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    merged = word_counts(known).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = staged(merged.where(F.col("docs") >= least_documents).drop("docs"), "terms")
    totals = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept")).withColumn("shards", F.ceil(F.col("kept") / WORDS_EACH))
    groups = known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna({"total": 0, "kept": 0, "shards": 1})
    placed = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    dealt = kept.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")))
    both = dealt.groupBy("lang", "shard").cogroup(placed.groupBy("lang", "shard"))
    found = both.applyInArrow(lambda terms, groups: shard_divergences(terms, groups, top), "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
