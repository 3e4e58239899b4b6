"""Count the tokens of documents under a unigram vocabulary, without making the tokens.

A pre-token is a word with the mark of the space before it. Its most probable split into pieces
of the vocabulary follows from a forward pass: the best score of each prefix is the best, over the
pieces that end there, of the score of what comes before plus the piece's own. The scores of a
prefix don't depend on what follows, so distinct pre-tokens are inserted in a trie whose nodes
hold them: a prefix that many words share is scored once, and a word's last node holds its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeshare.llm.common import parts_of
from spokeshare.llm.words import TEXT_AT_ONCE, WordHasher

SPACE_MARK = "▁"
#: Score of a character outside the vocabulary, below the least piece's.
UNKNOWN = 10.0
#: Trie nodes after which a task starts afresh.
MOST_NODES = 500_000
SLOT_BITS = 20


class Pieces(NamedTuple):
    """Log probability of each piece; a character that is no piece counts as its UTF-8 bytes."""

    scores: dict[str, float]
    longest: int
    unknown: float


def ranked_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece vocabulary file, as likely as Zipf's law has it for their rank.

    The file ranks its pieces by frequency but holds no probabilities. Control, unknown and byte
    pieces stand for no text and are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (k + 2) for k in range(len(usable))))
    scores = {model.id_to_piece(i): -math.log(k + 2) - total for k, i in enumerate(usable)}
    return Pieces(scores, max(map(len, scores)), min(scores.values()) - UNKNOWN)


class Trie:
    """Prefixes of pre-tokens as nodes, with the best score and token count of each."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}  # by parent node and code point
        self.best, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Tokens of the most probable split; among equals, the one whose last piece is longest."""
        nodes = [0]
        for end, letter in enumerate(word, 1):
            key = nodes[-1] << 21 | ord(letter)
            node = self.next.get(key)
            if node is None:
                node = self.next[key] = len(self.best)
                score, tokens = -math.inf, 0
                for start in range(max(0, end - self.pieces.longest), end):
                    piece = self.pieces.scores.get(word[start:end])
                    if piece is not None and self.best[nodes[start]] + piece > score:
                        score, tokens = self.best[nodes[start]] + piece, self.tokens[nodes[start]] + 1
                if letter not in self.pieces.scores and self.best[nodes[-1]] + self.pieces.unknown > score:
                    score, tokens = self.best[nodes[-1]] + self.pieces.unknown, self.tokens[nodes[-1]] + len(letter.encode("utf-8", "surrogatepass"))
                self.best.append(score)
                self.tokens.append(tokens)
            nodes.append(node)
        return self.tokens[nodes[-1]]


class Counter:
    """Counts of many texts at once; words that a task has met are told by 64-bit hashes."""

    def __init__(self, pieces: Pieces):
        self.trie, self.hasher = Trie(pieces), WordHasher(lower=False)
        self.hashes, self.counts = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        words = self.hasher.find(texts)
        slots = (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        counts = self.counts[slots]
        unknown = np.flatnonzero(self.hashes[slots] != words.hashes)
        if len(unknown):
            new, first, which = np.unique(words.hashes[unknown], return_index=True, return_inverse=True)
            spans = zip(words.starts[unknown[first]].tolist(), words.ends[unknown[first]].tolist(), strict=True)
            found = np.array([self.trie.count(SPACE_MARK + words.text[a:b].decode("utf-8", "surrogatepass")) for a, b in spans])
            at = slots[unknown[first]]
            self.hashes[at], self.counts[at] = new, found
            counts[unknown] = found[which]
            if len(self.trie.best) > MOST_NODES:
                self.trie.clear()
        so_far = np.concatenate([[0], np.cumsum(counts)])
        return words.counts, np.diff(so_far[np.concatenate([[0], np.cumsum(words.counts)])])


def counted(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Tokens of every whole text: doc_id, n_words, n_tokens.

    One row for each input row. Words are runs outside 0x20 and 0x09-0x0D; white space itself
    counts for nothing. A null, empty or blank text has no words and no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Counter(shared.value)
        for batch in batches:
            for part in parts_of(batch, 1, TEXT_AT_ONCE):
                words, tokens = count(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
