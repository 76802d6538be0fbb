"""Toxicity by a weighted finite-state pattern grammar.

Two machines are composed.  The lexicon reads letters and writes classes:
insult, threat, target, negation and reported speech; insults carry weights
learned from labelled documents, as whole words or as word beginnings (which
cover inflected forms).  The grammar reads the classes of one clause and
writes its score: an insult or threat aimed at someone counts more, one that
is denied or quoted counts as softened.  A document's score depends on its
matched clauses alone, through a logistic model of their sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest
from statistics import median
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.llm.logistic import fit_weights, sigmoid
from marketfin.llm.shared import sampled, stored

#: Words of the fixed classes, in English, German, French and Spanish.
THREATS = ("kill kills killing murder murders murdering hurt hurts hurting destroy destroys destroying beat beats beating "
           "töten töte tötet umbringen umbringe umbringt vernichten vernichte vernichtet "
           "tuer tue tuerai frapper frappe frapperai matar mato mataré golpear golpeo golpearé")
TARGETS = "you your yourself u they them he she him her these those du dich dir euch sie ihr ihn tu te toi vous ils elle tú usted ustedes ellos"
NEGATIONS = "not no never neither nor nobody cannot without nicht kein keine keiner keinen nie niemals niemand ne pas jamais non nunca jamás tampoco nadie"
REPORTS = "said says say called calls wrote writes claimed quoted allegedly sagte sagt schrieb nannte dit disait écrit appelle dijo dice escribió llamó"
FIXED = {word: kind for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS))
         for word in words.split()}

#: The grammar: state and class give the next state.  Negation and report stay in force until the clause ends.
#: A threat without a target before it waits for one that follows.
MOVES = {("plain", "threat"): "waiting", ("waiting", "target"): "aimed", ("waiting", "negation"): "soft", ("waiting", "report"): "soft",
         ("plain", "target"): "aimed", ("plain", "negation"): "soft", ("plain", "report"): "soft",
         ("aimed", "negation"): "soft", ("aimed", "report"): "soft"}
#: What an insult or threat is multiplied by in each state, and whether it counts as softened.  A waiting threat counts
#: when its target is read.
OUTPUT = {("plain", "insult"): (1.0, 0), ("aimed", "insult"): (1.5, 0), ("soft", "insult"): (1.0, 1),
          ("waiting", "insult"): (1.0, 0), ("waiting", "target"): (2.0, 0), ("aimed", "threat"): (2.0, 0), ("soft", "threat"): (0.5, 1)}

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
STEMS = range(4, 9)
#: Letters that a learned beginning leaves out at most: an inflection, not half of the word.
ENDING = 3


def stems(word: str, left: int | None = None) -> list[str]:
    """The beginnings of a word, each followed by ``*``; with ``left``, those that leave out so many letters at most."""
    return [word[:n] + "*" for n in STEMS if n <= len(word) and (left is None or len(word) <= n + left)]


def plain(text: str | None) -> str:
    """Lower-case text with one kind of apostrophe."""
    return (text or "").lower().replace("\u2019", "'")


class Grammar:
    """The composed machine.  ``insults`` maps a word, or a beginning followed by ``*``, to its weight; ``threat`` is
    the weight of a threat."""

    def __init__(self, insults: dict[str, float], threat: float = 1.0):
        self.insults, self.threat = insults, threat
        self.finder = ahocorasick.Automaton()
        for term in {*insults, *THREATS.split()}:
            self.finder.add_word(term.rstrip("*"), len(term.rstrip("*")))
        self.finder.make_automaton()

    def read_word(self, word: str) -> tuple[str | None, float]:
        """The lexicon's output for a word: a class and a weight."""
        weights = [self.insults[t] for t in (word, *stems(word)) if t in self.insults]
        if weights:
            return "insult", max(weights)
        # Contractions such as "won't" and "n'est".
        if word.endswith("n't") or word.startswith("n'"):
            return "negation", 0.0
        return FIXED.get(word), self.threat

    def score_clause(self, clause: str) -> tuple[float, float]:
        """What the clause asserts, and what it merely denies or reports."""
        state, sums = "plain", [0.0, 0.0]
        for word in WORD.findall(clause):
            kind, weight = self.read_word(word)
            if kind:
                factor, soft = OUTPUT.get((state, kind), (0.0, 0))
                sums[soft] += factor * weight
                state = MOVES.get((state, kind), state)
        return sums[0], sums[1]

    def features(self, text: str | None) -> list[float]:
        """Log sums of the asserted and softened clauses, and whether there are any."""
        text, done, sums = plain(text), 0, np.zeros(2)
        for end, size in self.finder.iter(text):
            start = end - size + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            stop = CLAUSE_END.search(text, end)
            stop = stop.start() if stop else len(text)
            first = max(text.rfind(c, done, start) for c in ".!?;:\n")
            sums += self.score_clause(text[max(first + 1, done):stop])
            done = stop
        return [*np.log1p(sums), float(sums.sum() > 0)]


def learn_insults(training: DataFrame, most: int = 5000, margin: float = 3.0) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with their log-odds.

    ``training`` has ``text`` and ``toxic``.  Texts count once for each term;
    near copies count once together: those with the same two words of smallest
    hash and a like number of words.  A beginning is learned from words that are
    little longer, but every harmless word that it would hit counts against it.  A term needs
    about one in 150 toxic texts (at least five) and odds of e^margin.  At most
    ``most`` terms, the commonest, are kept."""
    def list_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall(plain(text)))
                if words:
                    terms = words.union(*(stems(w, ENDING if toxic else None) for w in words))
                    yield pd.DataFrame({"term": list(terms), "toxic": toxic}).assign(
                        words=" ".join(nsmallest(2, words, key=lambda w: crc32(w.encode("utf-8", "surrogatepass")))), n=len(words))

    texts = training.select("text", "toxic")
    terms = texts.mapInPandas(list_terms, "term string, toxic boolean, words string, n long")
    copies = F.struct("words", F.floor(F.log2("n") * 4).alias("n"))
    counts = (terms.groupBy("term").agg(F.count_distinct(F.when(F.col("toxic"), copies)).alias("bad"),
                                        F.count_if(~F.col("toxic")).alias("good")))
    bad, good = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    found = (counts.where(F.col("bad") >= max(5, bad / 150)).withColumn("odds", odds).where(F.col("odds") > margin)
             .orderBy(F.desc("bad"), "term").limit(most).collect())
    return {r["term"]: r["odds"] for r in found}


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample_rows: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: its id and ``score`` (0 to 1, 0.5 and more: toxic).

    Learns from about ``sample_rows`` labelled documents at most, of those for
    which ``training`` (a condition on the id) holds; only their text is used.
    NULL and empty texts match no clause and get the lowest score that the
    model gives.  Rows with a NULL label or id are not learned from.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    known = labels.where(training & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), (F.col(label) > 0).alias("toxic"))
    # The sample's size is bounded by the parameter, so its ids can go to every task.
    known = F.broadcast(sampled(known, F.col("id"), sample_rows, known.count()))
    sample = stored(texts.join(known, "id"), "toxicity-sample")
    insults = learn_insults(sample)
    # A threat weighs as much as a typical insult.
    threat = median(insults.values()) if insults else 1.0

    def match(columns: list[str]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            grammar = Grammar(insults, threat)
            for batch in batches:
                yield batch[columns].assign(features=[grammar.features(t) for t in batch["text"]])
        return run

    learned = sample.mapInPandas(match(["toxic"]), "toxic boolean, features array<double>").toPandas()
    weights = np.zeros(4)
    if len(learned):
        x = np.column_stack([np.ones(len(learned)), np.stack(learned["features"])])
        weights = fit_weights(x, learned["toxic"].to_numpy(float), ridge=1e-4)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in match(["id"])(batches):
            if len(batch):
                yield pd.DataFrame({"id": batch["id"], "score": sigmoid(weights[0] + np.stack(batch["features"]) @ weights[1:])})

    return texts.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", doc_id)
