"""Remove passages that occur more than once in the corpus, wherever they start.

A passage is a window of `length` bytes. All suffixes of all texts are sorted by their first
`length` bytes only, most significant digits first, and a suffix that is alone in its group needs
no further pass: the groups that are left in the end are exactly the repeated windows.

Neighbouring windows overlap in most of their bytes, so they are sorted in runs, not one by one:

1. Every window has an anchor, the half-length string in it with the least hash. Equal windows have
   equal anchors at the same place. Windows in a row that share an anchor are one run.
2. The digit of a run is the string that all its windows hold. Runs alone with theirs are unique.
   Runs that are equal from end to end are repeated. The others are cut into shorter runs, whose
   windows share more bytes, and go through the next pass; in the last one a run is one window.

Digits are compared by 64-bit hashes, and the digits before them by their own, so windows are told
apart by 128 bits. Groups of equal runs are counted by partial aggregates and joined by inner joins
with tables read from files, whose skewed partitions Spark splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeshare.llm.common import map_batches, parts_of, staged
from spokeshare.llm.words import TEXT_AT_ONCE, mixed, odd_numbers, powers

#: Places of the anchor that the runs of each later pass span.
WIDTHS = (10, 1)
PLACE_BITS = 22
PLACES = np.uint64((1 << PLACE_BITS) - 1)
BYTE_VALUES, (BASE, LOW_FACTOR, HIGH_FACTOR) = odd_numbers(256, np.uint64, 301), odd_numbers(3, np.uint64, 302)


class Runs(NamedTuple):
    """Runs of windows: where the anchor is, its least and greatest place in the windows, the digest
    of what all windows share, and that of the whole run."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    core: np.ndarray
    whole: np.ndarray


class Bytes:
    """Hashes of any substring of a byte string, from running sums."""

    up, down = powers(int(BASE), 1), powers(int(BASE), 1)

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        if len(codes) >= len(self.up):
            size = max(2 * len(codes), 2 * TEXT_AT_ONCE)
            Bytes.up, Bytes.down = powers(int(BASE), size), powers(pow(int(BASE), -1, 1 << 64), size)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[codes] * self.up[: len(codes)], out=self.sums[1:])

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((self.sums[last] - self.sums[first]) * self.down[first])

    def whole_runs(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
        span = low.astype(np.uint64) * LOW_FACTOR + high.astype(np.uint64) * HIGH_FACTOR
        return mixed(self.between(anchor - high, anchor - low + length) + span)


def anchored(texts: list[bytes], length: int) -> tuple[Runs, np.ndarray]:
    """Runs of all windows of the texts, anchors counted from the start of all, and each run's text."""
    data = Bytes(b"".join(texts))
    sizes = np.array([len(t) for t in texts])
    half, places = length // 2, length - length // 2 + 1
    every = np.arange(len(data.sums) - half)
    least = (data.between(every, every + half) & ~PLACES) | every.astype(np.uint64)
    reach = 1
    while reach < places:  # least value among `reach` neighbours, up to all places of a window
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & PLACES).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    fits = np.cumsum(sizes)[text] - every[: len(anchor)] >= length
    anchor[~fits] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    used = anchor[first] >= 0
    first, last = first[used], last[used]
    anchor = anchor[first]
    low, high = anchor - last, anchor - first
    return Runs(anchor, low, high, data.between(anchor, anchor + half), data.whole_runs(anchor, low, high, length)), text[first]


def cut(texts: list[bytes], low: np.ndarray, high: np.ndarray, length: int, width: int) -> tuple[Runs, np.ndarray]:
    """Cut runs at multiples of `width` places. Each text reaches from its run's first to its last byte."""
    data = Bytes(b"".join(texts))
    at = np.cumsum([0, *(len(t) for t in texts[:-1])]) + high  # anchors in the joined texts
    parts = high // width - low // width + 1
    run = np.repeat(np.arange(len(texts)), parts)
    block = np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts) + (low // width)[run]
    least = block * width
    most = np.minimum(least + width - 1, length - length // 2)
    lows, highs, place = np.maximum(least, low[run]), np.minimum(most, high[run]), at[run]
    core = data.between(place - least, place - most + length)
    return Runs(place, lows, highs, mixed(core + block.astype(np.uint64)), data.whole_runs(place, lows, highs, length)), run


def first_runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs of every whole text: doc_id, copy, anchor, low, high, core, whole."""

    def found(ids: pa.RecordBatch, texts: list[bytes], rows: list[int], shifts: list[int]) -> pa.RecordBatch:
        runs, text = anchored(texts, length)
        starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
        owner = ids.select([0, 1]).take(pa.array(np.array(rows)[text]))
        anchor = runs.anchor - starts[text] + np.array(shifts)[text]
        return pa.RecordBatch.from_arrays([*owner.columns, *run_columns(runs._replace(anchor=anchor))], ["doc_id", "copy", *Runs._fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts_of(b, 2, TEXT_AT_ONCE)):
            texts, rows, shifts, size = [], [], [], 0
            for row, text in enumerate(part.column(2).to_pylist()):
                # A very long text is read in pieces; each has the windows that start in it.
                for shift in range(0, len(text) - length + 1, TEXT_AT_ONCE):
                    texts.append(text[shift : shift + TEXT_AT_ONCE + length - 1])
                    rows.append(row)
                    shifts.append(shift)
                    size += len(texts[-1])
                    if size > TEXT_AT_ONCE:
                        yield found(part, texts, rows, shifts)
                        texts, rows, shifts, size = [], [], [], 0
            if texts:
                yield found(part, texts, rows, shifts)

    enough = documents.where(F.octet_length("text") >= length)
    return enough.mapInArrow(run, "doc_id long, copy long, anchor long, low int, high int, core long, whole long")


def run_columns(runs: Runs) -> list[pa.Array]:
    places = [pa.array(p.astype(np.int32)) for p in (runs.low, runs.high)]
    return [pa.array(runs.anchor), *places, *(pa.array(h.view(np.int64)) for h in (runs.core, runs.whole))]


def shorter_runs(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Cut runs (run, own, low, high, text) for the next pass: run, own, low, high, core, whole."""

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        low, high = (batch.column(c).to_numpy().astype(np.int64) for c in (2, 3))
        found, which = cut(batch.column(4).to_pylist(), low, high, length, width)
        owner = batch.select([0, 1]).take(pa.array(which))
        return pa.RecordBatch.from_arrays([*owner.columns, *run_columns(found)[1:]], ["run", "own", *Runs._fields[1:]])

    return map_batches(runs, pieces, "run long, own boolean, low int, high int, core long, whole long")


def compared(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs that occur again from end to end, and one of each kind that has to be cut further.

    `own` is false for a run that stands for repeated ones: it needs no answer, but may hold windows
    of others.
    """
    names = [c for c in runs.columns if c not in ("core", "whole", "own")]
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    shared = staged(cores.where("n > 1").select("core", (F.col("least") != F.col("most")).alias("several")), "cores")
    left = staged(runs.join(shared, "core"), "runs")
    open_runs = left.where("several")
    kinds = open_runs.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*names)).alias("one"), F.min("own").alias("own"))
    kinds = staged(kinds, "kinds")
    again = open_runs.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
    repeated = left.where("not several").unionByName(again).where("own").select(*names)
    return repeated, kinds.select("one.*", (F.col("own") & (F.col("n") == 1)).alias("own"))


def by_document(documents: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents (doc_id, copy, text) with the array `found` of their rows' other columns."""
    others = [c for c in rows.columns if c not in ("doc_id", "copy")]
    lists = rows.groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("of")).agg(F.collect_set(F.struct(*others)).alias("found"))
    same = documents["doc_id"].eqNullSafe(lists["id"]) & (documents["copy"] == lists["of"])
    return documents.join(lists, same, how).select("doc_id", "copy", "text", "found")


def texts_of(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The runs (doc_id, copy, anchor, low, high, own) with their text, first byte to last."""

    def sliced(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(3)
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        run = pa.RecordBatch.from_struct_array(lists.flatten())
        texts = batch.column(2).to_pylist()
        ends = zip(row.tolist(), *(run.column(c).to_pylist() for c in ("anchor", "low", "high")), strict=True)
        text = [texts[r][anchor - high : anchor - low + length] for r, anchor, low, high in ends]
        owner = batch.select([0, 1]).take(pa.array(row))
        return pa.RecordBatch.from_arrays([*owner.columns, *run.columns, pa.array(text, pa.binary())], ["doc_id", "copy", *run.schema.names, "text"])

    return map_batches(by_document(documents, runs, "inner"), sliced, "doc_id long, copy long, anchor long, low int, high int, own boolean, text binary")


def repeated_runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows: doc_id, copy, anchor, low, high."""
    found, left = compared(staged(first_runs(documents, length).withColumn("own", F.lit(True)), "runs"))
    texts = staged(texts_of(documents, left, length).withColumn("run", F.monotonically_increasing_id()), "texts")
    left = texts.select("run", "own", "low", "high")
    whole = texts.select("run", "doc_id", "copy", "anchor", F.col("high").alias("top"), "text")
    for width in WIDTHS:
        text = F.substring("text", F.col("top") - F.col("high") + 1, F.col("high") - F.col("low") + length)
        runs = left.join(whole, "run").select("run", "own", "low", "high", text.alias("text"))
        again, left = compared(staged(shorter_runs(runs, length, width), "runs"))
        found = found.union(again.join(whole, "run").select("doc_id", "copy", "anchor", "low", "high"))
    return found


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Drop every byte that a repeated window covers: doc_id, n_bytes, spans, kept.

    One row for each input row. Texts count as UTF-8 bytes, and a window of `length` bytes repeats
    if it starts at any other place, in another text or its own. `spans` lists the dropped stretches
    (start, end) in order, apart from each other; `kept` holds the other bytes, which may not be
    whole characters. All occurrences go, the first too. A null text is empty; an empty text or one
    shorter than a window keeps everything. Two rows with the same text repeat each other, whatever
    their doc_ids.
    """
    # Rows that agree in both have the same spans, so repeated or null doc_ids do no harm.
    texts = documents.select("doc_id", F.xxhash64("text").alias("copy"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_runs(texts, length).select("doc_id", "copy", (F.col("anchor") - F.col("high")).alias("start"), (F.col("anchor") - F.col("low") + length).alias("end"))

    def dropped(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, joined, kept = batch.column(2).to_pylist(), [], []
        for text, found in zip(texts, batch.column(3), strict=True):
            starts, ends = merged(found.values) if found.is_valid else ([], [])
            joined.append([{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)))
        spans = pa.array(joined, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in texts]), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return map_batches(by_document(texts, spans, "left"), dropped, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def merged(spans: pa.StructArray) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover together."""
    starts, ends = (spans.field(f).to_numpy() for f in ("start", "end"))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.append(0, apart + 1)].tolist(), ends[np.append(apart, len(ends) - 1)].tolist()
