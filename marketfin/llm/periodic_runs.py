"""Finding stretches of text that repeat themselves.

A run is a stretch of words with a period: words that far apart are equal all
along, and no neighbouring word continues it.  For every period q, places 0,
q, 2q and so on form a grid; a run of that period covers two neighbouring grid
points, so comparing what follows them finds it.  All grids of a text of n
words have about n log n points together.

How far two places agree comes from ``SharedLengths``.  It sorts only the
suffixes that start at the places of a difference cover, a set of remainders
in which every distance occurs: any two places reach such starts after the
same few words.  Beyond them, the smallest entry of the sorted suffixes'
common lengths, looked up in a sparse table, is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Remainders modulo ``CYCLE`` in which every difference occurs.
CYCLE = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
#: Place of a remainder in the cover, or -1.
PLACE = np.full(CYCLE, -1)
PLACE[COVER] = np.arange(len(COVER))
#: For two remainders, the fewest steps after which both are in the cover.
STEPS = np.array([[next(d for d in range(CYCLE) if PLACE[(a + d) % CYCLE] >= 0 and PLACE[(b + d) % CYCLE] >= 0)
                   for b in range(CYCLE)] for a in range(CYCLE)])
#: Words compared at once; a longer text is taken whole.
CHUNK = 100_000
#: Grid points compared at once.
POINTS = 500_000


class SharedLengths:
    """How many words agree from two places on.  The last of ``words`` occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.rank: np.ndarray | None = None

    def _sort_samples(self) -> None:
        """Rank the sampled suffixes and tabulate the common lengths of neighbours."""
        count = -(-len(self.words) // CYCLE)
        padded = np.zeros((count + 1) * CYCLE, ">u4")
        padded[:len(self.words)] = self.words + 1
        starts = (np.arange(count)[:, None] * CYCLE + COVER).ravel()
        blocks = np.lib.stride_tricks.sliding_window_view(padded, CYCLE)[starts]
        keys = np.ascontiguousarray(blocks).view(f"S{4 * CYCLE}").ravel()
        # Levels rank the first 1, 2, 4... blocks of every sampled suffix.
        levels = [np.unique(keys, return_inverse=True)[1].ravel()]
        step = len(COVER)
        while levels[-1].max() + 1 < len(starts):
            after = np.full(len(starts), -1)
            after[:-step] = levels[-1][step:]
            pair = levels[-1] * (len(starts) + 1) + after + 1
            ranks = np.unique(pair, return_inverse=True)[1].ravel()
            if step >= len(starts) or ranks.max() == levels[-1].max():
                # Only suffixes past the last word are still equal; their order does not matter.
                ranks = np.empty(len(starts), np.int64)
                ranks[np.argsort(levels[-1], kind="stable")] = np.arange(len(starts))
                levels.append(ranks)
                break
            levels.append(ranks)
            step *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            step = len(COVER) << depth
            inside = np.maximum(left, right) < len(starts)
            same = inside.copy()
            same[inside] = levels[depth][left[inside]] == levels[depth][right[inside]]
            shared[same] += CYCLE << depth
            left[same] += step
            right[same] += step
        inside = np.flatnonzero(np.maximum(left, right) < len(starts))
        differ = blocks[left[inside]] != blocks[right[inside]]
        shared[inside] += np.where(differ.any(axis=1), differ.argmax(axis=1), CYCLE)
        self.least = [shared]
        while 2 << len(self.least) - 1 <= len(shared):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of different places, the number of equal words from both on."""
        steps = STEPS[left % CYCLE, right % CYCLE]
        length = np.zeros(len(left), np.int64)
        open_ = np.arange(len(left))
        ready = []
        for at in range(CYCLE):
            done = steps[open_] == at
            ready.append(open_[done])
            open_ = open_[~done]
            open_ = open_[self.words[left[open_] + at] == self.words[right[open_] + at]]
            length[open_] += 1
            if not len(open_):
                break
        synced = np.concatenate(ready)
        if len(synced):
            length[synced] += self._sampled(left[synced] + steps[synced], right[synced] + steps[synced])
        return length

    def _sampled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.rank is None:
            self._sort_samples()
        a, b = (self.rank[at // CYCLE * len(COVER) + PLACE[at % CYCLE]] for at in (left, right))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for depth in np.unique(level):
            at = level == depth
            table = self.least[depth]
            found[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(depth))])
        return found


def find_runs(words: np.ndarray, sizes: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in several texts, by start and period.

    ``words`` holds the texts' word numbers, each text followed by a number that
    occurs once; ``sizes`` their lengths without it."""
    shared = SharedLengths(words)
    first = np.cumsum(sizes + 1) - sizes - 1
    most = np.where(sizes >= least_words, sizes // least_repeats, 0)
    begin = np.repeat(first, most)
    period = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    points = (np.repeat(sizes, most) - 1) // period
    found = [np.zeros((0, 3), np.int64)]
    for part in np.split(np.arange(len(period)), np.flatnonzero(np.diff(np.cumsum(points) // POINTS)) + 1):
        count = points[part]
        q = np.repeat(period[part], count)
        number = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(begin[part], count) + number * q
        length = np.zeros(len(q), np.int64)
        equal = np.flatnonzero(words[at] == words[at + q])
        length[equal] = shared(at[equal], at[equal] + q[equal])
        # The first grid point of a run agrees this far; the one before it does not reach it.
        enough = length >= np.maximum(least_words, least_repeats * q) - 2 * q + 1
        enough[1:] &= (number[1:] == 0) | (length[:-1] < q[1:])
        at, q, length, number = at[enough], q[enough], length[enough], number[enough]
        # The run starts less than a period earlier: search for the earliest place that agrees up to here.
        low, high = np.where(number == 0, at, at - q + 1), at.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            reaches = shared(middle, middle + q[open_]) >= at[open_] - middle
            high[open_[reaches]] = middle[reaches]
            low[open_[~reaches]] = middle[~reaches] + 1
        whole = at + q + length - low
        long = whole >= np.maximum(least_words, least_repeats * q)
        found.append(np.column_stack([low, whole, q])[long])
    runs = np.concatenate(found)
    # A multiple of a run's period finds the same stretch again; the smallest period counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Texts in order, in lists of about ``CHUNK`` words."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _judge(texts: list[list[bytes]], least_words: int, least_repeats: int) -> Iterator[tuple[int, list[dict], str]]:
    """The number of words, the runs and the collapsed text of each text."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    words = np.empty(ends[-1] + 1, np.int64)
    own = np.ones(len(words), bool)
    own[ends] = False
    words[ends] = len(numbers) + np.arange(len(texts))
    words[own] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    runs = find_runs(words, sizes, least_words, least_repeats)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    cuts = np.searchsorted(runs[:, 0], np.append(0, ends))
    for i, text in enumerate(texts):
        start = ends[i] - sizes[i]
        part = runs[cuts[i]:cuts[i + 1]]
        kept = text if not len(part) else [text[j] for j in np.flatnonzero(~repeated[start:ends[i]]).tolist()]
        yield (len(text), [{"start": s - int(start), "length": n, "period": q} for s, n, q in part.tolist()],
               b" ".join(kept).decode("utf-8", "replace"))


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 24,
                  least_repeats: int = 3) -> DataFrame:
    """One row per row of ``docs`` with the stretches that repeat themselves.

    Columns: the id; ``n_words``; ``runs``, an array of ``start`` (in words from
    0), ``length`` and smallest ``period``, sorted by start and period; and
    ``collapsed``, the words joined by single spaces without those that a run only
    repeats, that is all after its first ``period`` words.

    Words end at ASCII white space and are compared exactly.  A run has at least
    ``least_words`` words and ``least_repeats`` (2 or more) times its period.  NULL,
    empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows are judged one by one; other columns are not read.
    """
    if least_repeats < 2:
        raise ValueError("a period shows from two repeats on")
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch["text"]]
            rows = [row for part in _chunks(texts) for row in _judge(part, least_words, least_repeats)]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"]).assign(id=batch["id"].to_numpy())

    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInPandas(run, "n_words long, runs array<struct<start long, length long, period long>>, "
                                    f"collapsed string, id {kind}")
    return found.select(F.col("id").alias(doc_id), "n_words", "runs", "collapsed")
