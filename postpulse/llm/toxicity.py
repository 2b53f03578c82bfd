"""Toxicity scores from a learned lexicon, misspellings and the context of each term.

The lexicon is learned from labelled documents: words, and word stems, that toxic ones use
far more often.  Its trie is walked together with a Levenshtein automaton of each word,
so misspelled terms are found without trying every term.  A term inside quotation marks,
or after a word of reporting, counts for less than one used as abuse.  A logistic
curve, fitted on the same documents, turns the evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 6_000          # at most so many labelled documents are read to fit the model
FIT_CHARS = 100_000       # none of them longer than this
LEXICON_SIZE = 2_000
THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6)
FUZZY_FROM = 5            # shorter terms have too many neighbours to allow a misspelling
MIN_CONTEXTS = 4          # a term must be in so many toxic documents, after so many different words,
MIN_SHARE = 0.01          # in this share of them at least
MIN_RATIO = 6.0           # and so many times as often as in other documents
QUOTED = 0.3              # weight of a quoted or reported term next to a used one
CONTEXT = 60              # characters looked at on either side of a term
REMEMBERED_WORDS = 200_000
WORD = re.compile(r"\w+")
OPEN_QUOTE = re.compile(r"(?:^|[\s(])[\"'“„«‘‚][^\"”“»’]*$")
CLOSE_QUOTE = re.compile(r"^[^\"“„«‘]*?[\"'”“»’](?:[\s.,;:!?)]|$)")
REPORTING = re.compile(r"\b(?:said|says|called|quoted|wrote|word|term|sagte|schrieb|dijo|llamó|palabra|disait|appelé|mot)\W+$")


@dataclass
class Lexicon:
    """Terms with weights.  A stem, written with a final ``*``, matches every word it starts."""

    weights: dict[str, float]
    curve: list[float] = field(default_factory=lambda: [-6.0, 1.5, 1.0, 0.0])

    def __post_init__(self):
        self.trie: dict = {}
        self.known: dict[str, tuple[float, bool] | None] = {}
        for term in self.weights:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.stems = {t[:-1]: w for t, w in self.weights.items() if t.endswith("*")}
        # One edit leaves a start or an end of nearly half the term as it is.
        self.starts, self.ends = set(), set()
        for term in self.weights:
            if len(term) >= FUZZY_FROM and not term.endswith("*"):
                half = (len(term) - 1) // 2
                for length in range(len(term) - 1, len(term) + 2):
                    self.starts.add((length, term[:half]))
                    self.ends.add((length, term[-half:]))
        self.halves = sorted({len(part) for _, part in self.starts})

    def starts_with_stem(self, word: str) -> float:
        """The largest weight of a stem that ``word`` starts with, or 0."""
        return max([self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) > n], default=0.0)

    def misspelled(self, word: str) -> str | None:
        """The term one insertion, deletion, replacement or swap of letters away from ``word``.

        A state of the automaton is a place in the word, the edits still allowed and the
        trie node reached; of several terms the alphabetically first is taken.
        """
        states, found = [(self.trie, 0, 1)], set()
        while states:
            node, at, edits = states.pop()
            rest = word[at:]
            if len(rest) <= edits and len(node.get("", "")) >= FUZZY_FROM:
                found.add(node[""])
            if rest and rest[0] in node:
                states.append((node[rest[0]], at + 1, edits))
            if edits:
                if rest:
                    states.append((node, at + 1, 0))
                if len(rest) > 1 and rest[0] != rest[1] and rest[0] in node.get(rest[1], ()):
                    states.append((node[rest[1]][rest[0]], at + 2, 0))
                for letter, below in node.items():
                    if letter and letter != "*":
                        states.append((below, at, 0))
                        if rest and letter != rest[0]:
                            states.append((below, at + 1, 0))
        return min((t for t in found if not t.endswith("*")), default=None)

    def match(self, word: str) -> tuple[float, bool] | None:
        """(weight, exact) of the term that ``word`` is, starts with or misspells."""
        if word not in self.known:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            weight = max(self.weights.get(word, 0.0), self.starts_with_stem(word))
            hit = (weight, True) if weight else None
            size = len(word)
            if not hit and any((size, word[:n]) in self.starts or (size, word[-n:]) in self.ends for n in self.halves):
                term = self.misspelled(word)
                hit = (self.weights[term], False) if term else None
            self.known[word] = hit
        return self.known[word]

    def evidence(self, text: str) -> list[float]:
        """Constant, summed ratios of exact terms and of misspelled ones, and length; all but the first logarithmic."""
        text = text.lower()
        words = set(WORD.findall(text))
        exact = misspelled = 0.0
        for word in words:
            if hit := self.match(word):
                weight = math.exp(hit[0]) * abuse(text, word)
                exact, misspelled = (exact + weight, misspelled) if hit[1] else (exact, misspelled + weight)
        return [1.0, math.log1p(exact), math.log1p(misspelled), math.log1p(len(words))]

    def score(self, text: str | None) -> float:
        """How likely a reader labels ``text`` toxic, from 0 to 1."""
        z = float(np.dot(self.curve, self.evidence(text or "")))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))


def abuse(text: str, word: str) -> float:
    """1 if ``word`` is used at least once outside quotation marks and reported speech."""
    for found in re.finditer(rf"\b{re.escape(word)}\b", text):
        before = text[max(0, found.start() - CONTEXT):found.start()]
        after = text[found.end():found.end() + CONTEXT]
        if not (REPORTING.search(before) or OPEN_QUOTE.search(before) and CLOSE_QUOTE.search(after)):
            return 1.0
    return QUOTED


def learn_weights(labelled: list[tuple[str, int]]) -> dict[str, float]:
    """Log ratio of use in toxic and other texts, for terms that toxic texts clearly prefer.

    In toxic texts a term counts once per different word before it, so the words of one
    text with many copies do not pass for vocabulary.
    """
    forms = lambda w: [w, *(w[:n] + "*" for n in STEM_LENGTHS if len(w) > n)]
    count, holders, others = Counter(bool(y) for _, y in labelled), Counter(), Counter()
    toxic_words = [WORD.findall(text.lower()) for text, toxic in labelled if toxic]
    for words in toxic_words:
        holders.update({form for word in set(words) for form in forms(word)})
    contexts = {form: set() for form, n in holders.items() if n >= max(MIN_CONTEXTS, MIN_SHARE * count[True])}
    for words in toxic_words:
        for before, word in set(zip(["", *words], words)):
            for form in forms(word):
                if form in contexts:
                    contexts[form].add(before)
    contexts = {form: min(len(seen), holders[form]) for form, seen in contexts.items()}
    contexts = {form: n for form, n in contexts.items() if n >= max(MIN_CONTEXTS, MIN_SHARE * count[True])}
    for text, toxic in labelled:
        if not toxic:
            others.update({f for w in set(WORD.findall(text.lower())) for f in forms(w) if f in contexts})
    ratios = {f: n / count[True] / ((others[f] + 0.5) / (count[False] + 1)) for f, n in contexts.items()}
    spread = lambda f: not f.endswith("*") or largest[f] < 0.6 * contexts[f]  # a stem of several words, not of one
    largest = Counter()
    for word in (f for f in contexts if not f.endswith("*")):
        for stem in forms(word)[1:]:
            largest[stem] = max(largest[stem], contexts[word])
    best = sorted((f for f, r in ratios.items() if r >= MIN_RATIO and spread(f)), key=lambda f: (-contexts[f] * math.log(ratios[f]), f))
    return {f: math.log(ratios[f]) for f in best[:LEXICON_SIZE]}


def fit(labelled: list[tuple[str, int]]) -> Lexicon:
    """Learn terms from one half of the texts and the curve from the other, then terms from all.

    Without texts of both kinds the lexicon is empty and every score is low.
    """
    if len({bool(y) for _, y in labelled}) < 2:
        return Lexicon({})
    lexicon = Lexicon(learn_weights(labelled[::2]))
    x = np.array([lexicon.evidence(t) for t, _ in labelled[1::2]]).reshape(-1, 4)
    y = np.array([float(bool(y)) for _, y in labelled[1::2]])
    prior = np.array(lexicon.curve)
    curve = prior.copy()
    loss = lambda c: np.logaddexp(0, x @ c).sum() - y @ x @ c + 0.5 * ((c - prior) ** 2).sum()
    for _ in range(50):  # Newton steps to the most likely curve, held near the prior
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(4), x.T @ (p - y) + curve - prior)
        while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-9:
            step /= 2
        curve -= step
    return Lexicon(learn_weights(labelled), curve.tolist())


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS, max_chars: int = FIT_CHARS) -> Lexicon:
    """Fit on at most ``max_rows`` labelled documents that are not held out, picked by a hash of the id."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    return fit([(r.text, r.toxic) for r in sorted(rows, key=lambda r: r.doc_id)])


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text column; NULL and empty texts get the score of a text without terms."""
    weights, curve = lexicon.weights, lexicon.curve

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Lexicon(weights, curve)
        for texts in batches:
            yield pd.Series(map(own.score, texts), dtype="float64")

    return scores.asNondeterministic()(text)  # keeps the optimizer from scoring once per use


def score_documents(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on); own columns of these names are replaced."""
    scored = docs.withColumn("score", toxicity(F.col("text"), lexicon))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
