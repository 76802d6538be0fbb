"""Finding licence texts and notices in documents.

All licence templates form one suffix automaton over words.  A document is
read through it once: after every word, the automaton's state tells the
longest piece of any template that ends there (the matching statistics).
Pieces of ``LEAST`` words and more are chained in template order, over small
gaps where a copy was edited, and a chain that covers most of its template is
a licence span.  Short phrases are found exactly in the same reading.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.llm.licence_texts import PHRASES, TEMPLATES

#: Bytes to the lower-cased letters a-z, digits and non-ASCII bytes that form words; all others to a space.
TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Words of the shortest piece that counts towards a template.
LEAST = 3
#: Words that may differ between two pieces of a chain.
GAP = 30


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class Piece(NamedTuple):
    """Consecutive words shared with a template; ``start`` in the text, ``at`` in the template."""

    template: int
    start: int
    at: int
    size: int


class Chain(NamedTuple):
    start: int
    end: int
    at: int
    covered: int


class LicenceAutomaton:
    """A generalised suffix automaton: every state stands for word sequences that
    end at the same places of the templates."""

    def __init__(self, phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]):
        self.phrase_labels = [label for _, label in phrases]
        self.template_labels = [label for label, _ in templates]
        texts = [split_words(text) for text in (*(p for p, _ in phrases), *(t for _, t in templates))]
        self.codes: dict[bytes, int] = {}
        strings = [[self.codes.setdefault(w, len(self.codes)) for w in text] for text in texts]
        self.follow: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for string in strings:
            state = 0
            for word in string:
                state = self._extend(state, word)
        self.sizes = [len(s) for s in strings[len(phrases):]]
        self.phrase_sizes = [len(s) for s in strings[:len(phrases)]]
        order = sorted(range(len(self.link)), key=self.longest.__getitem__)
        self.phrases = self._phrase_states(strings[:len(phrases)], order)
        self.reach = self._template_places(strings[len(phrases):], order)
        self.neighbours = np.unique([a * len(self.codes) + b for s in strings for a, b in zip(s, s[1:])])

    def _state(self, longest: int, follow: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.follow[last].get(word)
        if known is not None:
            return self._exact(last, known, word)
        new, at = self._state(self.longest[last] + 1, {}, 0), last
        while at >= 0 and word not in self.follow[at]:
            self.follow[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._exact(at, self.follow[at][word], word)
        return new

    def _exact(self, before: int, state: int, word: int) -> int:
        """The state whose longest sequence is that of ``before`` and ``word``, split off ``state`` if need be."""
        if self.longest[state] == self.longest[before] + 1:
            return state
        part = self._state(self.longest[before] + 1, dict(self.follow[state]), self.link[state])
        self.link[state] = part
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = part
            before = self.link[before]
        return part

    def _walk(self, string: list[int]) -> Iterator[int]:
        state = 0
        for word in string:
            state = self.follow[state][word]
            yield state

    def _phrase_states(self, phrases: list[list[int]], order: list[int]) -> list[tuple[int, ...]]:
        """For each state, the phrases that end wherever its sequences do."""
        found: list[tuple[int, ...]] = [()] * len(self.link)
        for number, phrase in enumerate(phrases):
            if phrase:
                *_, state = self._walk(phrase)
                found[state] += (number,)
        for state in order[1:]:
            found[state] += found[self.link[state]]
        return found

    def _template_places(self, templates: list[list[int]], order: list[int]) -> list[dict[tuple[int, int], int]]:
        """For each state, where ``LEAST`` or more of its last words end in a template.

        Keys are a template and a number of its words; values say how many words agree there."""
        ends: list[set[tuple[int, int]]] = [set() for _ in self.link]
        for number, template in enumerate(templates):
            for at, state in enumerate(self._walk(template), 1):
                ends[state].add((number, at))
        for state in reversed(order[1:]):
            if self.longest[self.link[state]] >= LEAST:
                ends[self.link[state]] |= ends[state]
        reach: list[dict[tuple[int, int], int]] = [{} for _ in self.link]
        for state in order[1:]:
            if self.longest[state] >= LEAST:
                reach[state] = reach[self.link[state]] | dict.fromkeys(ends[state], self.longest[state])
        return reach

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[Piece]]:
        """The phrases (number, start) and the maximal template pieces in ``words``."""
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        # Only where two neighbours also meet in a template can anything of two words match.
        both = (codes[:-1] >= 0) & (codes[1:] >= 0)
        near = np.flatnonzero(both)
        near = near[np.isin(codes[near] * len(self.codes) + codes[near + 1], self.neighbours)]
        phrases: list[tuple[int, int]] = []
        pieces: list[Piece] = []
        if not len(near):
            return phrases, pieces
        breaks = np.flatnonzero(np.diff(near) > 1) + 1
        for start, stop in zip(near[np.append(0, breaks)].tolist(), near[np.append(breaks, len(near)) - 1].tolist()):
            state = size = 0
            for at, word in enumerate(codes[start:stop + 2].tolist(), start):
                before, held = self.reach[state], size
                while state and word not in self.follow[state]:
                    state = self.link[state]
                    size = self.longest[state]
                state = self.follow[state][word]
                size += 1
                phrases += [(p, at + 1 - self.phrase_sizes[p]) for p in self.phrases[state] if self.phrase_sizes[p] <= size]
                if before:
                    self._end_pieces(pieces, before, held, at, self.reach[state])
            self._end_pieces(pieces, self.reach[state], size, stop + 2, {})
        return phrases, pieces

    def _end_pieces(self, pieces: list[Piece], places: dict[tuple[int, int], int], size: int, end: int,
                    after: dict[tuple[int, int], int]) -> None:
        """Add the pieces that the next word does not continue."""
        for (template, at), agree in places.items():
            agree = min(agree, size)
            if agree >= LEAST and (template, at + 1) not in after:
                pieces.append(Piece(template, end - agree, at - agree, agree))

    def spans(self, pieces: list[Piece], least_share: float) -> tuple[list[tuple[str, int, int, float]], float]:
        """Chains that cover ``least_share`` of their template, as (label, first word, word after the
        last, share), and the largest share of any chain.

        Chains end where a gap is too long, so only those of the last ``GAP`` words are open at a time.
        Of overlapping spans with one label, the one that covers most stays."""
        open_: dict[int, list[Chain]] = {}
        found: list[tuple[str, int, int, float]] = []
        best = 0.0
        for piece in sorted(pieces, key=lambda p: (p.start, p.size)):
            end, at = piece.start + piece.size, piece.at + piece.size
            near = [c for c in open_.get(piece.template, ()) if piece.start - c.end <= GAP]
            chain = Chain(piece.start, end, at, piece.size)
            for c in near:
                if c.end < end and c.at < at and piece.at - c.at <= GAP:
                    covered = c.covered + min(piece.size, end - c.end, at - c.at)
                    if covered > chain.covered:
                        chain = Chain(c.start, end, at, covered)
            open_[piece.template] = [*near, chain]
            share = chain.covered / self.sizes[piece.template]
            best = max(best, share)
            if share >= least_share:
                found.append((self.template_labels[piece.template], chain.start, chain.end, share))
        kept: dict[str, list[tuple[str, int, int, float]]] = {}
        for span in sorted(found, key=lambda s: (s[1], s[2])):
            same = kept.setdefault(span[0], [])
            if same and same[-1][2] > span[1]:
                if (span[3], span[2] - span[1]) > (same[-1][3], same[-1][2] - same[-1][1]):
                    same[-1] = span
            else:
                same.append(span)
        return sorted((s for spans in kept.values() for s in spans), key=lambda s: (s[1], s[2], s[0])), best


@lru_cache(maxsize=4)
def automaton(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]) -> LicenceAutomaton:
    """The automaton of these texts, built once in each Python process."""
    return LicenceAutomaton(phrases, templates)


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  doc_id: str = "doc_id", text: str = "text", least_share: float = 0.75) -> DataFrame:
    """One row per row of ``docs`` with the licences in its text.

    Columns: the id; ``n_words``; ``phrases``, every place of one of ``phrases``
    (a mapping from phrase to label) as ``label`` and ``start``; ``spans``, the
    places that cover at least ``least_share`` of one of ``templates`` (label and
    text) as ``label``, ``start``, ``stop`` (the word after) and ``share``; and
    ``score``, 1 for a text with a phrase and else the largest covered share of
    any template.  Words are runs of letters, digits and non-ASCII characters,
    counted from 0.

    A NULL, empty or wordless text has no words and score 0.  Repeated rows are read one by one; other columns are not read.
    """
    texts = tuple(phrases.items()), tuple(map(tuple, templates))
    if any(len(split_words(p)) < 2 for p in phrases) or any(len(split_words(t)) < LEAST for _, t in templates):
        raise ValueError(f"a phrase needs two words or more, a template {LEAST}")
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = automaton(*texts)
        for batch in batches:
            rows = []
            for words in map(split_words, batch["text"]):
                places, pieces = machine.read(words)
                spans, share = machine.spans(pieces, least_share) if pieces else ([], 0.0)
                rows.append((len(words), [{"label": machine.phrase_labels[p], "start": at} for p, at in places],
                             [dict(zip(("label", "start", "stop", "share"), s)) for s in spans], 1.0 if places else share))
            yield pd.DataFrame(rows, columns=["n_words", "phrases", "spans", "score"]).assign(id=batch["id"].to_numpy())

    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInPandas(scan, "n_words long, phrases array<struct<label string, start long>>, "
                                     "spans array<struct<label string, start long, stop long, share double>>, "
                                     f"score double, id {kind}")
    return found.select(F.col("id").alias(doc_id), "n_words", "phrases", "spans", "score")
