"""Sampled subword segmentation over the pieces of a SentencePiece model.

Every way to spell a text by the model's pieces is a path through a lattice.
Forward filtering sums the probability of all paths to each position;
backward sampling then draws one path from the end.  The random numbers come
from the row's key, so the same row always gets the same segmentation.
Characters without a piece are spelt by their UTF-8 bytes, and decoding the
pieces gives back exactly the text.

Pieces never cross from a word into the next, so the lattice of a batch is
built once for each distinct word, and all words of the batch advance together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
#: In a lattice, the code of that sign where a text itself contains it: no piece has it.
LITERAL = 0x110000
UNIT = re.compile(r" *[^ ]+| +")
MIX = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers from counters (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceLattice:
    """The pieces of a model with probabilities, and sampling over them.

    Unigram models state log probabilities.  In a BPE model the score is the
    order of merging; a piece then gets a probability in inverse proportion to
    its rank.  ``smoothing`` is the exponent of every probability: below 1 it
    evens the choice out, and large values prefer the likeliest pieces."""

    def __init__(self, model: bytes, smoothing: float = 1.0):
        model = SentencePieceProcessor(model_proto=model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if any(not model.is_byte(int(i)) for i in self.bytes):
            raise ValueError("the model needs a piece for every byte")
        plain = [i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                                         or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if scores.min() < -1000:
            scores = -np.log(np.where(scores < -1e8, len(pieces), -scores) + 10.0)
        self.spelling = np.array([p.replace(SPACE, " ").encode() for p in pieces], object)
        self.spelling[self.bytes] = [bytes([b]) for b in range(256)]
        self.longest = max(len(pieces[i]) for i in plain)
        #: By length: sorted hashes of the pieces, their ids and log probabilities, and where each run of 20 first bits starts.
        self.tables = {}
        for size in range(1, self.longest + 1):
            chosen = [(i, s) for i, s in zip(plain, scores) if len(pieces[i]) == size]
            if chosen:
                letters = np.array([[ord(c) for c in pieces[i]] for i, _ in chosen], np.uint64)
                hashes = np.zeros(len(chosen), np.uint64)
                for column in letters.T:
                    hashes = self._extend(hashes, column)
                order = np.argsort(hashes)
                hashes, slot = hashes[order], (hashes[order] >> np.uint64(44)).astype(np.int64)
                place = np.full(1 << 20, -1, np.int32)
                place[slot[::-1]] = np.arange(len(slot), dtype=np.int32)[::-1]
                self.tables[size] = (np.append(hashes, np.zeros(8, np.uint64)), np.array([i for i, _ in chosen], np.int32)[order],
                                     smoothing * np.array([s for _, s in chosen])[order], place, int(np.bincount(slot).max()))
        self.missing = smoothing * float(scores.min()) - 5.0  # for each byte of a character that has no piece

    @staticmethod
    def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return (hashes + letters + np.uint64(1)) * MIX

    def _edges(self, letters: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece (-1: bytes) and log probability of all lattice edges."""
        at, hashes, found = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
        covered = np.zeros(len(letters), bool)
        for size in range(1, self.longest + 1):
            inside = at + size <= stop[at]
            at, hashes = at[inside], hashes[inside]
            hashes = self._extend(hashes, letters[at + size - 1])
            if size in self.tables:
                table, ids, logs, slots, run = self.tables[size]
                place = slots[(hashes >> np.uint64(44)).astype(np.int64)]
                maybe = np.flatnonzero(place >= 0)
                for step in range(run):
                    spot = place[maybe] + step
                    hit = table[spot] == hashes[maybe]
                    starts, spot = at[maybe[hit]], spot[hit]
                    found.append((starts, np.full(len(starts), size), ids[spot], logs[spot]))
                    if size == 1:
                        covered[starts] = True
        bare = np.flatnonzero(~covered)
        width = 1 + (letters[bare] > 0x7F) + (letters[bare] > 0x7FF).astype(int) + (letters[bare] > 0xFFFF)
        found.append((bare, np.ones(len(bare), int), np.full(len(bare), -1), self.missing * width))
        return tuple(np.concatenate(column) for column in zip(*found))

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """One segmentation of each text as piece ids, drawn by the text's key (unsigned 64-bit)."""
        codes: dict[str, int] = {}
        units = [[codes.setdefault(u, len(codes)) for u in UNIT.findall(t)] for t in texts]
        counts = np.array([len(u) for u in units], np.int64)
        if not codes:
            return [np.zeros(0, np.int32) for _ in texts]
        word = np.fromiter((c for u in units for c in u), np.int64, counts.sum())
        sizes = np.array([len(c) for c in codes])
        ends = np.cumsum(sizes)
        letters = np.frombuffer("".join(codes).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        letters = np.where(letters == ord(SPACE), np.uint64(LITERAL), np.where(letters == 32, np.uint64(ord(SPACE)), letters))
        start, length, piece, log = self._edges(letters, np.repeat(ends, sizes))
        # Filter forward, letter by letter in all words at once.  Node p is the place after letter p.
        last = start + length - 1
        order = np.argsort(last, kind="stable")
        start, piece, log = start[order], piece[order], log[order]
        fan = np.bincount(last, minlength=len(letters))
        heads = np.append(0, np.cumsum(fan))
        reach, weight = np.zeros(len(letters) + 1), np.empty(len(log))
        begin, left = ends - sizes, np.argsort(-sizes, kind="stable")
        for depth in range(int(sizes.max())):
            left = left[:np.searchsorted(-sizes[left], -depth)]
            node = begin[left] + depth
            first = np.cumsum(fan[node]) - fan[node]
            edges = np.arange(first[-1] + fan[node[-1]]) + np.repeat(heads[node] - first, fan[node])
            # reach[p + 1] belongs to node p, and a word's first letter starts from 0.
            value = log[edges] + reach[start[edges]]
            top = np.maximum.reduceat(value, first)
            value = np.exp(value - np.repeat(top, fan[node]))
            total = np.add.reduceat(value, first)
            weight[edges] = value / np.repeat(total, fan[node])
            inner = node + 1 < ends[left]
            reach[node[inner] + 1] = (top + np.log(total))[inner]
        ladder = np.cumsum(weight)
        # Sample backward, all words together; equal words stand side by side.
        row = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        going = np.argsort(word, kind="stable")
        seed = scrambled((keys[row] + nth.astype(np.uint64) * MIX) * MIX)[going]
        place, front, steps, taken = (ends - 1)[word[going]], begin[word[going]], [], np.zeros(len(word), np.int64)
        while len(going):
            draw = (scrambled(seed + np.array([len(steps) + 1], np.uint64) * MIX) >> np.uint64(11)).astype(float) / 2 ** 53
            low, high = heads[place], heads[place + 1]
            base = np.where(low > 0, ladder[low - 1], 0.0)
            edge = np.clip(np.searchsorted(ladder, base + draw * (ladder[high - 1] - base), side="right"), low, high - 1)
            steps.append((going, edge))
            taken[going] += 1
            more = start[edge] > front
            going, seed, front, place = going[more], seed[more], front[more], start[edge[more]] - 1
        behind, path = np.cumsum(taken), np.empty(taken.sum(), np.int64)
        for turn, (going, edge) in enumerate(steps):
            path[behind[going] - 1 - turn] = edge
        return self._spelt(np.repeat(row, taken), piece[path], letters[start[path]], len(texts))

    def _spelt(self, owner: np.ndarray, ids: np.ndarray, letter: np.ndarray, texts: int) -> list[np.ndarray]:
        """Piece ids by text, with the bytes of characters that have no piece."""
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            spelling, width = [], np.ones(len(ids), np.int64)
            for i in bare:
                raw = {LITERAL: SPACE, ord(SPACE): " "}.get(int(letter[i]), chr(min(int(letter[i]), 0x10FFFF))).encode("utf-8", "surrogatepass")
                spelling.append(self.bytes[list(raw)])
                width[i] = len(raw)
            place = np.repeat(np.arange(len(ids)), width)
            ids, owner = ids[place], owner[place]
            ids[ids < 0] = np.concatenate(spelling)
        return np.split(ids.astype(np.int32), np.searchsorted(owner, np.arange(1, texts)))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell."""
        return b"".join(self.spelling[ids]).decode("utf-8", "surrogatepass")


def slices(text: str, size: int) -> list[str]:
    """The text in parts of at most ``size`` characters, cut between words where there is a place for it."""
    parts, at = [], 0
    while len(text) - at > size:
        cut = text.rfind(" ", at + 1, at + size)
        while cut > at and text[cut - 1] == " ":
            cut -= 1
        cut = cut if cut > at else at + size
        parts.append(text[at:cut])
        at = cut
    return [*parts, text[at:]]


def encode_texts(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", smoothing: float = 1.0,
                 seed: int = 0, letters: int = 250_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``pieces`` (piece ids) and ``lossless``.

    The segmentation is sampled anew for every id, text and ``seed``, and the
    same for the same three.  ``lossless`` tells that decoding the pieces gave
    the text back.  A NULL text has NULL pieces, an empty one none.  Texts are
    worked on ``letters`` characters at a time, whatever their length.
    ``model_file`` is read by the program that calls this.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceLattice(model.value, smoothing)
        for batch in batches:
            sizes = batch["text"].map(lambda t: len(t or "")).to_numpy()
            for _, part in batch.groupby(np.cumsum(sizes) // letters):
                parts = [slices(t or "", letters) for t in part["text"]]
                owner = np.repeat(np.arange(len(part)), [len(p) for p in parts])
                keys = part["key"].to_numpy().view(np.uint64)[owner]
                keys = scrambled(keys + np.concatenate([np.arange(len(p)) for p in parts]).astype(np.uint64))
                pieces: list[list[np.ndarray]] = [[] for _ in parts]
                texts = [t for p in parts for t in p]
                loads = np.cumsum([len(t) for t in texts]) // letters
                for load in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(loads)) + 1):
                    for i, found in zip(load, lattice.sample([texts[i] for i in load], keys[load])):
                        pieces[owner[i]].append(found)
                joined = [None if t is None else np.concatenate(p) for t, p in zip(part["text"], pieces)]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "pieces": joined,
                                    "lossless": [p is None or lattice.decode(p) == t for p, t in zip(joined, part["text"])]})

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(doc_id, text, F.lit(seed)).alias("key"))
    return rows.mapInPandas(run, f"id {kind}, pieces array<int>, lossless boolean").withColumnRenamed("id", doc_id)


def decode_pieces(encoded: DataFrame, model_file: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``text`` spelt from ``pieces``; NULL pieces give NULL."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = PieceLattice(model.value)
        for batch in batches:
            yield batch.map(lambda p: None if p is None else lattice.decode(np.asarray(p, np.int64)))

    return encoded.withColumn(text, spell(pieces))
