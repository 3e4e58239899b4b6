"""Byte-pair encoding and decoding with a public vocabulary file.

The vocabulary file is the JSON of the `tokenizers` library: NFC and lower case, a split into
words, bytes written as printable characters, and ranked merges with a word-end mark. Nothing is
trained here. White space always ends a word, so a text is encoded word by word, and a task merges
each distinct word once.

New words are merged together, as rows of contiguous arrays: the ids of a word's parts and,
beside them, the rank of each part's merge with its right neighbour. Every step scans each row for
its lowest rank, joins the two parts, deletes the boundary between them and refreshes the two
neighbouring ranks. Words are short, so a scan beats any other structure; the few runs longer
than `LONG_WORD` parts use a heap with the same outcome.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spokeshare.llm.common import parts_of
from spokeshare.llm.words import TEXT_AT_ONCE, WordHasher

LONG_WORD = 128
#: Distinct runs that a task remembers before it starts afresh, and the slots in which it finds them.
REMEMBERED_WORDS = 1_000_000
SLOT_BITS = 20
#: Rows that are decoded at a time.
ROWS_AT_ONCE = 512
NO_MERGE = np.iinfo(np.int32).max
#: Runs with characters past the Latin ones go through the library's normalizer and splitter, whose
#: Unicode version decides what is a letter.
BEYOND_LATIN = regex.compile(r"[^\x00-\u024f]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in plain else next(spare)) for b in range(256)}


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches values[start : start + count], one after another."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


def tokens_by_id(spec: dict) -> dict[int, str]:
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def join_tokens(ids: Iterable[int], tokens: dict[int, str]) -> str:
    """The vocabulary names no decoder: the tokens, special ones too, joined by spaces."""
    return " ".join(map(tokens.__getitem__, ids))


class Vocabulary:
    """Merges, ids and pre-tokenization of one vocabulary file, given as its JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = tokens_by_id(spec)
        characters = byte_characters()
        self.bytes_of = {c: b for b, c in characters.items()}
        self.inner = np.array([ids[characters[b]] for b in range(256)], np.int32)
        self.last = np.array([ids[characters[b] + end] for b in range(256)], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.made = np.array([ids[a + b] for a, b in pairs], np.int32)  # by rank
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs])
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]
        self.rank_of: dict[int, int] = {}  # filled for the first long word
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        library = Tokenizer.from_str(text)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.hasher = WordHasher(lower=False)
        self.forget()

    def forget(self) -> None:
        """Start afresh: no known runs. A run's hash names the slot that holds it, the latest one winning."""
        self.slot_hash, self.slot_run = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.starts, self.counts, self.ids = np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has.

        Runs between ASCII white space are told apart by 64-bit hashes and encoded when new.
        """
        runs = self.hasher.find(texts)
        if len(self.starts) > REMEMBERED_WORDS:
            self.forget()
        slots = (runs.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = self.slot_run[slots]
        unknown = np.flatnonzero(self.slot_hash[slots] != runs.hashes)
        if len(unknown):
            hashes, first, which = np.unique(runs.hashes[unknown], return_index=True, return_inverse=True)
            spans = zip(runs.starts[unknown[first]].tolist(), runs.ends[unknown[first]].tolist(), strict=True)
            places = self.learn([runs.text[a:b].decode("utf-8", "replace") for a, b in spans])
            new = slots[unknown[first]]
            self.slot_hash[new], self.slot_run[new] = hashes, places
            at[unknown] = places[which]
        counts = self.counts[at]
        so_far = np.concatenate([[0], np.cumsum(counts)])
        text_ends = so_far[np.concatenate([[0], np.cumsum(runs.counts)])]
        return gathered(self.ids, self.starts[at], counts), np.diff(text_ends)

    def learn(self, new: list[str]) -> np.ndarray:
        """Encode distinct runs and remember them; returns the place of each.

        Ordinary runs are split into words by one search over all of them, with line ends between.
        """
        plain = [r for r in new if (r.isascii() or not BEYOND_LATIN.search(r)) and "<|" not in r]
        other = [r for r in new if not r.isascii() and BEYOND_LATIN.search(r) or "<|" in r]
        found = self.pattern.findall(unicodedata.normalize("NFC", "\n".join(plain)).lower()) + ["\n"] * bool(plain)
        for run in other:
            found += [*self.words(run), "\n"]
        places: dict[str | int, int] = {"\n": 0}
        at = np.array([places.setdefault(w, len(places)) for w in found], np.int64)
        words = [w.encode() if isinstance(w, str) else w for w in places]
        starts, counts, ids = self.merge(words)
        counts[0] = 0  # the line ends
        ends = np.concatenate([[0], np.cumsum(counts[at])[at == 0]])
        place = dict(zip(plain + other, range(len(self.starts), len(self.starts) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, (ends[:-1] + len(self.ids)).astype(np.int32)])
        self.counts = np.concatenate([self.counts, np.diff(ends).astype(np.int32)])
        self.ids = np.concatenate([self.ids, gathered(ids, starts[at], counts[at])])
        return np.array([place[r] for r in new], np.int32)

    def words(self, run: str) -> Iterator[str | int]:
        """The words of a run by the library's own rules, with the ids of special tokens."""
        for piece in self.special_pattern.split(run) if self.special_pattern else [run]:
            if piece in self.special:
                yield self.special[piece]
            else:
                for word, _ in self.split(self.normalize(piece)):
                    yield bytes(map(self.bytes_of.__getitem__, word)).decode()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, NO_MERGE where there is none; an id below 0 merges with nothing."""
        keys = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], NO_MERGE)

    def merge(self, words: list[bytes | int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, count and ids of each word."""
        lengths = np.array([0 if isinstance(w, int) else len(w) for w in words], np.int64)
        counts = np.ones(len(words), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []  # word and ids, a row for each word of as many parts
        shortest = 0
        for longest in (4, 8, 12, 16, 24, 40, LONG_WORD):
            rows = np.flatnonzero((lengths > shortest) & (lengths <= longest))
            done += self.merge_rows(rows, [words[r] for r in rows], lengths[rows], longest) if len(rows) else []
            shortest = longest
        for r in np.flatnonzero((lengths == 0) | (lengths > LONG_WORD)):
            ids = [words[r]] if isinstance(words[r], int) else self.merge_long(words[r])
            done.append((np.array([r]), np.array([ids], np.int32)))
        for rows, ids in done:
            counts[rows] = ids.shape[1]
        order = np.concatenate([rows for rows, _ in done])
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return starts, counts, np.concatenate([ids.ravel() for _, ids in done])

    def merge_rows(self, rows: np.ndarray, words: list[bytes], lengths: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
        inside = np.arange(longest) < lengths[:, None]
        ids = np.full((len(words), longest + 1), -1, np.int32)
        codes = np.zeros((len(words), longest), np.uint8)
        codes[inside] = np.frombuffer(b"".join(words), np.uint8)
        ids[:, :-1][inside] = self.inner[codes[inside]]
        each = np.arange(len(words))
        ids[each, lengths - 1] = self.last[codes[each, lengths - 1]]
        ranks = np.full((len(words), longest), NO_MERGE, np.int32)
        ranks[inside] = self.ranks(ids[:, :-1][inside], ids[:, 1:][inside])
        out, columns = [], np.arange(longest)
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            lowest = ranks[each, at]
            if (ended := lowest == NO_MERGE).any():
                n = lengths[ended]
                out += [(rows[ended][n == k], ids[ended][n == k, :k]) for k in np.unique(n)]
                go_on = ~ended
                rows, ids, ranks, lengths, at, lowest = rows[go_on], ids[go_on], ranks[go_on], lengths[go_on], at[go_on], lowest[go_on]
                each = np.arange(len(rows))
            ids[each, at] = self.made[lowest]
            lengths = lengths - 1
            shifted = columns + (columns > at[:, None])
            ids[:, :-1] = np.take_along_axis(ids, shifted, axis=1)
            # The last column of ids stays -1, and a deleted boundary takes its rank with it.
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_MERGE), columns + (columns >= at[:, None]), axis=1)
            ranks[each, at] = self.ranks(ids[each, at], ids[each, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self.ranks(ids[left, at[left] - 1], ids[left, at[left]])
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges, lowest rank first and leftmost among equals, from a heap."""
        codes = np.frombuffer(word, np.uint8)
        ids = [*self.inner[codes[:-1]].tolist(), int(self.last[codes[-1]])]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        ranks = self.rank_of = self.rank_of or dict(zip(self.keys.tolist(), self.by_key.tolist(), strict=True))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids) and (rank := ranks.get((ids[i] << 32) + ids[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # a part of this pair has been merged meanwhile
            ids[i], ids[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        return join_tokens(ids, self.tokens)


def read_vocabulary(path: str) -> str:
    """The vocabulary's JSON text (under 2 MB), read once where the job is planned."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def loaded(text: str) -> Vocabulary:
    """The vocabulary of this Python process; tasks that follow one another share its words."""
    return Vocabulary(text)


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids array<int>.

    One row for each input row, repeated ids included. A null or empty text, or one of white space
    alone, has an empty array. Other columns of the input are not read. `vocabulary` is the JSON
    text of the vocabulary; it travels to the executors as one broadcast of that fixed size.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(shared.value)
        for batch in batches:
            for part in parts_of(batch, 1, TEXT_AT_ONCE // 2):
                ids, counts = words.encode(part.column(1).to_pylist())
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(ids))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decoded text of every row of ids: doc_id, ids, decoded string.

    No ids give an empty text; a null array gives null. An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_by_id(json.loads(shared.value))
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                texts = [join_tokens(ids.values.to_numpy().tolist(), tokens) if ids.is_valid else None for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
