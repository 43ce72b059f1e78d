"""Toxicity of texts by a weighted grammar of insults and threats in their clauses.

Insults and threats alone say little: "nobody called you an idiot" holds the
same word as "you idiot".  Small finite-state transducers therefore pass over
the words of a clause.  The first marks insults and threats; those for
targets, negations and reported speech each add their own mark to what stands
near such a word.  They are composed on demand, and run once forwards and once
backwards, since a target may stand before or after the insult.  What a clause
with certain marks is worth is learned from labelled texts, and so are the
insults: beginnings of words that toxic texts share and others lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import run_hashes, save_step

#: Beginnings of common insults, known without any learning.
INSULTS = """idiot moron imbecil stupid scumbag loser dumbass asshole bastard dummkopf arschloch
vollidiot trottel connard abruti crétin enfoiré gilipollas cabrón estúpid""".split()
#: Beginnings of threats.
THREATS = """kill murder strangle umbringen erwürgen abstechen tuerai égorge matar matarte estrangul""".split()
#: Whole words that name the person addressed, negate a clause or report what somebody said.
TARGETS = """you your you're youre u ya du dich dir dein deine ihr euch sie tu te toi ton vous votre tú ti te usted
ustedes vosotros""".split()
NEGATIONS = """not no never nobody isn't aren't don't won't nicht kein keine keinen nie niemand pas jamais aucun aucune
personne nunca jamás nadie ningún""".split()
REPORTS = """said says say called wrote quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió
llamó""".split()

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", ""
#: Lengths of the word beginnings that are tried as insults.
BEGINNINGS = range(3, 13)

Step = Callable[[int, str], tuple[int, str]]


def near(word_class: str, mark: str, reach: int) -> Step:
    """Transducer that adds ``mark`` to insults and threats up to ``reach`` words after ``word_class``."""
    def step(left: int, symbol: str) -> tuple[int, str]:
        if symbol == word_class:
            return reach, symbol
        return max(0, left - 1), symbol + mark if left and symbol.startswith((INSULT, THREAT)) else symbol
    return step


class Composed:
    """Several transducers in a row, each reading what the one before it writes; transitions are kept."""

    def __init__(self, *steps: Step) -> None:
        self.steps, self.known = steps, {}

    def run(self, symbols: list[str]) -> list[str]:
        state, out = (0,) * len(self.steps), []
        for symbol in symbols:
            if (state, symbol) not in self.known:
                after, written = [], symbol
                for step, own in zip(self.steps, state):
                    own, written = step(own, written)
                    after.append(own)
                self.known[state, symbol] = tuple(after), written
            state, written = self.known[state, symbol]
            out.append(written)
        return out


@dataclass
class ToxicityModel:
    """Beginnings of insults, and the share of toxic texts by the marks of their worst clause."""

    insults: list[str]
    shares: dict[str, float]

    def __getstate__(self) -> dict:
        return {"insults": self.insults, "shares": self.shares}

    @cached_property
    def words(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem in THREATS:
            found.add_word(stem, (len(stem), THREAT))
        for stem in [*INSULTS, *self.insults]:
            found.add_word(stem, (len(stem), INSULT))
        found.make_automaton()
        return found

    @cached_property
    def classes(self) -> dict[str, str]:
        return {w: c for c, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}

    @cached_property
    def forwards(self) -> Composed:
        return Composed(near(REPORT, "+reported", 12), near(NEGATION, "+negated", 4), near(TARGET, "+directed", 4))

    @cached_property
    def backwards(self) -> Composed:
        return Composed(near(REPORT, "+reported", 6), near(TARGET, "+directed", 3))

    def clauses(self, text: str | None) -> list[str]:
        """The marks of every clause of ``text`` that holds an insult or a threat."""
        text = (text or "").lower()
        starts = {}
        for end, (length, kind) in self.words.iter(text):
            start = end + 1 - length
            if not start or not text[start - 1].isalpha():
                starts[start] = kind
        found, done = [], 0
        for start in sorted(starts):
            if start < done:
                continue
            low = max(done, *(text.rfind(end, done, start) + 1 for end in ".!?;\n"))
            stop = CLAUSE_END.search(text, start)
            done = stop.end() if stop else len(text)
            symbols = [starts.get(w.start()) or self.classes.get(w.group().replace("’", "'"), OTHER)
                       for w in WORD.finditer(text, low, done)]
            marked = zip(self.forwards.run(symbols), self.backwards.run(symbols[::-1])[::-1])
            found += [_joined(f, b) for f, b in marked if f.startswith((INSULT, THREAT))]
        return found

    def score(self, text: str | None) -> float:
        """Likelihood of being toxic: the share learned for the worst clause, and more for each further one."""
        found = self.clauses(text)
        if not found:
            return self.shares[OTHER]
        return 1 - (1 - max(map(self.shares.__getitem__, found))) / len(found) ** 0.5


def _joined(forwards: str, backwards: str) -> str:
    kind, *marks = forwards.split("+")
    return "+".join([kind, *sorted({*marks, *backwards.split("+")[1:]})])


#: What a clause is worth before any text is seen: the share of toxic texts, weighing as much as two texts.
EXPECTED = {OTHER: 0.1} | {
    "+".join([kind, *marks]): share for kind, shares in (
        (INSULT, (0.8, 0.9, 0.4, 0.5, 0.4, 0.5, 0.3, 0.3)), (THREAT, (0.3, 0.8, 0.1, 0.3, 0.1, 0.4, 0.1, 0.2)))
    for marks, share in zip(([], ["directed"], ["negated"], ["directed", "negated"], ["reported"],
                             ["directed", "reported"], ["negated", "reported"],
                             ["directed", "negated", "reported"]), shares)}


def _outline(text: str | None) -> int:
    """A number that near copies of a text mostly share: the least hash of its runs of five words."""
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = run_hashes(hashes, min(5, len(words))) if len(words) else hashes
    return int(runs.min().astype(np.int64)) if len(runs) else 0


def _beginnings(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in BEGINNINGS if n <= len(w)}


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, toxic_col: str,
                   learn_rows: int = 40_000, chance: float = 1e-6) -> ToxicityModel:
    """A model from the texts in ``docs`` whose row of ``labels`` has 0 or 1 in ``toxic_col``.

    It is fitted on about ``learn_rows`` labels, chosen by a hash of
    ``id_col``.  Near copies in this sample count once, so words that only one
    much copied text holds are not taken for insults.  Insults are beginnings
    of words that mostly toxic texts hold, in so many of them that it happens
    by chance with a probability below ``chance``; after that the same texts
    show what the clauses are worth.  Without labelled texts the model rests
    on what is known beforehand.
    """
    toxic = F.col(toxic_col)
    known = labels.where(toxic.isin(0, 1)).select(F.col(id_col).alias("id"), toxic.cast("boolean").alias("toxic"))
    share = min(1.0, learn_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")

    @F.arrow_udf("long")
    def outline(texts: pa.Array) -> pa.Array:
        return pa.array([_outline(t) for t in texts.to_pylist()], pa.int64())

    sample = save_step(labelled.withColumn("outline", outline("text")).dropDuplicates(["outline", "toxic"]), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(Counter)
        for batch in batches:
            for is_toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                seen[is_toxic].update(_beginnings(text))
        for is_toxic, texts in seen.items():
            yield pa.RecordBatch.from_pydict({"stem": pa.array(texts.keys(), pa.string()), "toxic": [is_toxic] * len(texts),
                                              "texts": pa.array(texts.values(), pa.int64())})

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = (sample.select("toxic", "text").mapInArrow(count, "stem string, toxic boolean, texts long")
              .groupBy("stem").agg(F.sum(F.when(F.col("toxic"), F.col("texts")).otherwise(0)).alias("a"),
                                   F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("texts"))).alias("b")))
    # How surprising it is (in nats) that so many of the texts with a beginning are toxic, if it meant nothing.
    share = max(1, sizes.get(True, 0)) / max(2, sum(sizes.values()))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    surprise = a * F.log(a / (a + b) / share) + F.when(b > 0, b * F.log(b / (a + b) / (1 - share))).otherwise(0)
    marked = counts.where((a > 0) & (a >= 3 * b) & (surprise >= -math.log(chance)))
    model = ToxicityModel(_apart(marked.collect()), EXPECTED)  # no more than the sampled texts can hold

    @F.arrow_udf("string")
    def worst(texts: pa.Array) -> pa.Array:
        return pa.array([max(model.clauses(t), key=EXPECTED.__getitem__, default=OTHER) for t in texts.to_pylist()], pa.string())

    seen = sample.groupBy(worst("text").alias("marks")).agg(
        F.count(F.lit(1)).alias("texts"), F.count_if("toxic").alias("toxic")).collect()
    learned = {r["marks"]: (r["toxic"] + 2 * EXPECTED[r["marks"]]) / (r["texts"] + 2) for r in seen}
    return ToxicityModel(model.insults, EXPECTED | learned)


def _apart(rows: list) -> list[str]:
    """Of nested beginnings the one in most toxic texts and fewest others; of equally good ones the longest."""
    kept, starts_of_kept = set(), set()
    for row in sorted(rows, key=lambda r: (r["b"] - r["a"], -len(r["stem"]), r["stem"])):
        starts = {row["stem"][:n] for n in range(1, len(row["stem"]) + 1)}
        if row["stem"] not in starts_of_kept and not starts & kept:
            kept.add(row["stem"])
            starts_of_kept |= starts
    return sorted(kept)


def with_toxicity(docs: DataFrame, text_col: str, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name``: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts get the score of texts without any insult or threat.
    Rows, their number and all other columns stay as they are (one called
    ``name`` is replaced); an empty table gives an empty result.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn(name, score(F.col(text_col)))
