"""Toxicity by a weighted lexicon.

Texts are folded first: letters of other scripts, digits and signs that stand in
for Latin letters become those letters, and l becomes i, as 1 stands for both.  Accents stay, as they tell words apart.  One Aho-Corasick automaton then
finds the lexicon's terms at the starts of words and the exception phrases in
which they are harmless.  The weights found, set against the text's length, give the score.

``fit`` extends the lexicon with word beginnings that mark toxic texts in a set of labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.tokens import slices
from caseflow.sinks.files import materialize

#: Terms known without any labels; each also matches longer words that begin with it.
TERMS = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "fuck", "idiot", "imbecile",
         "loser", "moron", "pathetic", "retard", "scum", "shithead", "slut", "stupid", "trash", "worthless", "whore")
#: Phrases in which a term is harmless.
EXCEPTIONS = ("circus clown", "class clown", "clown car", "clown fish", "clownfish", "pond scum", "scumble",
              "sore loser", "trash bag", "trash bin", "trash can", "trash collection", "flame retardant", "retardant")
#: Characters that stand in for Latin letters: digits and signs, then Greek and Cyrillic look-alikes.
STAND_INS = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
             "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
             "а": "a", "в": "b", "е": "e", "з": "e", "и": "u", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
             "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ӏ": "i", "ı": "i", "ł": "i", "ø": "o"}
#: Labelled texts used for fitting at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
#: Lengths of the word beginnings that may become terms.
SHORTEST, LONGEST = 4, 8
#: How much more frequent a term must be in toxic texts than in others.
LEAST_RATIO = 6
#: Terms a fit considers and adds at most.
CANDIDATES, ADDED = 5_000, 500
TERM_WEIGHT = 5.0


def _folding() -> dict[int, str]:
    table = {ord(k): v for k, v in STAND_INS.items()}
    for code in range(0xFF01, 0xFF5F):  # full-width forms
        plain = chr(code - 0xFEE0).lower()
        table[code] = STAND_INS.get(plain, plain if plain.isalnum() else " ")
    table |= dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF], "")
    table |= {c: " " for c in range(128) if chr(c) not in STAND_INS and not chr(c).isalnum()}
    return table


_FOLDING = _folding()
#: The same with a full stop for every sign that can end a sentence.
_STOPPED = _FOLDING | dict.fromkeys(map(ord, ".!?"), ".")


def fold(text: str | None, stops: bool = False) -> str:
    """Lower-case words between single spaces, stand-ins replaced; starts and ends with a space.

    With ``stops`` a full stop stands as a word of its own wherever a sentence may end.
    """
    folded = (text or "").lower().translate(_STOPPED if stops else _FOLDING)
    return f" {' '.join((folded.replace('.', ' . ') if stops else folded).split())} "


def spellings(phrase: str) -> list[str]:
    """The folded phrase, also with 6 for any b or g in it."""
    return ["".join(letters) for letters in product(*((c, "6") if c in "bg" else (c,) for c in fold(phrase).strip()))]


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and how weight and length make a score."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    #: Bias, and factors of log(1 + weight found) and log(1 + words).
    factors: tuple[float, float, float] = (-3.0, 3.0, -0.3)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            for word in spellings(term):
                found.add_word(f" {word}", (len(word), weight))
        for phrase in self.exceptions:
            for words in spellings(phrase):
                if " " in words:  # a whole phrase, perhaps in the plural
                    for ending in (" ", "s "):
                        found.add_word(f" {words}{ending}", (len(words + ending), None))
                else:
                    found.add_word(f" {words}", (len(words), None))
        found.make_automaton()
        return found

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        bias, found, length = self.factors
        return 1 / (1 + np.exp(-(bias + found * np.log1p(weight) + length * np.log1p(words))))


def weigh(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, int]:
    """(sum of the weights of all terms outside exception phrases, number of words) of the whole text.

    Where terms begin at the same word, the heaviest counts.  An exception phrase lies within one sentence.
    """
    folded = fold(text, stops=True)
    best: dict[int, float] = {}
    excused = []
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if weight is None:
            excused.append((start, end))
        elif weight > best.get(start, 0):
            best[start] = weight
    for start, end in excused:
        for at in [a for a in best if start <= a <= end]:
            del best[at]
    return sum(best.values()), folded.count(" ") - 1 - folded.count(".")


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", least: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on).

    Null and empty texts have no terms and the score that goes with that.  All other columns,
    repeated rows included, pass through.
    """
    if clash := {"score", "predicted"} & set(docs.columns):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in (part for whole in batches for part in slices(whole, text)):
            found = np.array([weigh(automaton, t) for t in batch.column(text).to_pylist()], float).reshape(-1, 2)
            values = lexicon.score(*found.T)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values), pa.array((values >= least).astype(np.int32))],
                                             names=schema.names)

    return docs.mapInArrow(apply, schema)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> Lexicon:
    """A lexicon from labelled documents (``labels``: key, label 0 or 1; null labels are skipped).

    A word beginning becomes a term if it is LEAST_RATIO times as frequent in toxic as in
    other texts and still marks enough toxic texts that the terms chosen before it mark
    less than a few times.  Without labels of both kinds the built-in lexicon is returned.
    """
    base = Lexicon(dict.fromkeys(TERMS, TERM_WEIGHT))
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(F.max(label).alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS))
    # At most FIT_ROWS ids, so the broadcast is bounded.
    sample = materialize(docs.join(F.broadcast(chosen), docs[key] == chosen["id"])
                         .select("y", docs[text].alias("text")).distinct(), "labelled-texts")
    sizes = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    if len(sizes) < 2:
        return base

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for kind, value in zip(batch.column("y").to_pylist(), batch.column("text").to_pylist()):
                counts[kind].update({w[:n] for w in set(fold(value).split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield from _counted(counts)
                counts = (Counter(), Counter())
        yield from _counted(counts)

    counts = sample.mapInArrow(begin, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = ((F.col("toxic") + 0.5) / (sizes[1] + 1)) / ((F.col("other") + 0.5) / (sizes[0] + 1))
    found = (counts.withColumn("ratio", ratio).where((F.col("toxic") >= 3) & (F.col("ratio") >= LEAST_RATIO))
             .orderBy(F.desc(F.col("toxic") * F.log("ratio")), F.desc(F.length("term")), "term").limit(CANDIDATES).collect())
    weights = {r.term: float(np.log(r.ratio)) for r in found}

    marks = sample.where("y = 1").mapInArrow(_marked(list(weights)), "terms array<int>").collect()
    terms = dict(base.terms) | _select([r.terms for r in marks], weights)
    lexicon = Lexicon(terms, base.exceptions)
    return Lexicon(terms, base.exceptions, _factors(sample, lexicon))


def _counted(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                                      pa.array([counts[0][t] for t in terms], pa.int64())], names=["term", "toxic", "other"])


def _marked(terms: list[str]):
    """For every text, the numbers of the ``terms`` that words in it begin with."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {t: n for n, t in enumerate(terms)}
        for batch in batches:
            found = [sorted({numbers[w[:n]] for w in set(fold(t).split()) for n in range(SHORTEST, LONGEST + 1)
                             if w[:n] in numbers}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["terms"])
    return mark


def _select(texts: list[list[int]], weights: dict[str, float]) -> dict[str, float]:
    """Terms that mark many texts; a text counts half as much for each term that marks it already."""
    names = list(weights)
    within: list[list[int]] = [[] for _ in names]
    for i, terms in enumerate(texts):
        for t in terms:
            within[t].append(i)
    holders = [np.array(w, np.int64) for w in within]
    share = np.ones(len(texts))
    least = max(2.0, 0.005 * len(texts))
    out: dict[str, float] = {}
    left = set(range(len(names)))
    while left and len(out) < ADDED:
        support = {t: share[holders[t]].sum() for t in left}
        best = max(left, key=lambda t: (round(support[t] * weights[names[t]], 6), len(names[t]), names[t]))
        if support[best] < least:
            left.discard(best)
            continue
        left = {t for t in left if support[t] >= least
                and not (names[t].startswith(names[best]) or names[best].startswith(names[t]))}
        share[holders[best]] /= 2
        out[names[best]] = weights[names[best]]
    return out


def _factors(sample: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Bias and factors by ridge logistic regression on two figures of each labelled text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([weigh(automaton, t) for t in batch.column("text").to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             names=["y", "weight", "words"])

    rows = np.array(sample.mapInArrow(measure, "y int, weight double, words double").collect(), float)
    y, x = rows[:, 0], np.stack([np.ones(len(rows)), np.log1p(rows[:, 1]), np.log1p(rows[:, 2])], axis=1)
    factors = np.zeros(3)
    # Toxic texts are few: they count more, half way to an even balance.
    share = np.where(y == 1, np.sqrt((y == 0).sum() / (y == 1).sum()), 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ factors))
        slope = x.T @ (share * (y - p)) - 0.1 * factors
        factors += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(factors.tolist())
