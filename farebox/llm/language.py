"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks serves all languages: bit ``l`` of a slot belongs to
language ``l``'s Bloom filter (a slot has several masks where there are many).  The masks at an n-gram's slots, combined with
AND, name at once every language that contains it.  A text is given the
language that contains the largest share of its n-grams, after the share that
the filter would report by chance is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM = 4
SLOT_BITS = 20
#: Odd multipliers that spread an n-gram's code over the slots, one for each probe.
SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Characters handled at a time, which bounds the memory of one long text.
BLOCK = 1 << 20
#: Languages in one mask.
MASK_BITS = 63


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def grams(text: str) -> Iterator[np.ndarray]:
    """Codes of the text's lower-cased letter n-grams, in blocks; runs of other characters are one space."""
    for at in range(0, len(text), BLOCK):
        part = f" {text[at:at + BLOCK + GRAM - 1].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        kept = letter | np.concatenate(([True], letter[:-1]))
        codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
        codes = np.pad(codes, (0, max(0, GRAM - len(codes))), constant_values=32)
        code = np.zeros(len(codes) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            code = (code << np.uint64(16)) ^ (code >> np.uint64(48)) ^ codes[i:i + len(code)]
        yield code


def slots(codes: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each n-gram, one array for each probe."""
    return [(codes * np.uint64(m)) >> np.uint64(64 - SLOT_BITS) for m in SPREAD]


@dataclass
class LanguageFilter:
    """The bit-sliced filter: rows of ``masks`` by slot, and the languages by bit, most frequent first."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self) -> None:
        filled = [np.count_nonzero(self.masks[i // MASK_BITS] >> i % MASK_BITS & 1) / (1 << SLOT_BITS)
                  for i in range(len(self.languages))]
        self.by_chance = np.array(filled) ** len(SPREAD)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and the corrected share of n-grams that it contains, from 0 to 1."""
        hits, total = np.zeros(len(self.languages)), 0
        for codes in grams(text or ""):
            probes = slots(codes)
            found = [np.bitwise_and.reduce([mask[s] for s in probes]) for mask in self.masks]
            hits += [np.count_nonzero(found[i // MASK_BITS] & (1 << i % MASK_BITS)) for i in range(len(self.languages))]
            total += len(codes)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        share = np.clip((hits / total - self.by_chance) / (1 - self.by_chance + 1e-12), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def learn_languages(texts: DataFrame, text_col: str, lang_col: str, texts_per_language: int = 1000,
                    least_texts: int = 2, least_share: float = 0.25) -> LanguageFilter:
    """Fit the filter on a bounded sample of labelled texts.

    About ``texts_per_language`` texts of each language are drawn by a hash of
    the text; rows with a null text or label don't take part.  An n-gram counts
    for a language when at least ``least_texts`` sampled texts have it and its
    share among them is at least ``least_share`` of the largest such share of
    any language, so that quotations do not teach a foreign language.
    """
    labelled = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in
             labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}  # one row for each language
    languages = list(sizes)
    masks = np.zeros((-(-len(languages) // MASK_BITS), 1 << SLOT_BITS), np.int64)
    if not languages:
        return LanguageFilter([], masks)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
                           < F.element_at(share, F.col("lang")))

    @F.arrow_udf("array<long>")
    def text_grams(column: pa.Array) -> pa.Array:
        return pa.array([np.unique(np.concatenate([*grams(t.as_py()), np.empty(0, np.uint64)])).view(np.int64)
                         for t in column], pa.list_(pa.int64()))

    @F.arrow_udf("array<int>")
    def gram_slots(codes: pa.Array) -> pa.Array:
        found = np.stack(slots(codes.to_numpy().view(np.uint64)), axis=1).astype(np.int32)
        return pa.array(list(found), pa.list_(pa.int32()))

    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    size = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                          for x in (lang, float(min(n, texts_per_language)))])
    counted = (drawn.select("lang", F.explode(text_grams("text")).alias("gram")).groupBy("gram", "lang").count()
               .select("gram", F.element_at(number, F.col("lang")).alias("number"), "count",
                       (F.col("count") / F.element_at(size, F.col("lang"))).alias("share")))
    known = (counted.groupBy("gram").agg(F.collect_list(F.struct("number", "count", "share")).alias("langs"),
                                         F.max("share").alias("most"))
             .select("gram", F.inline(F.filter(
                 "langs", lambda x: (x["count"] >= least_texts) & (x["share"] >= least_share * F.col("most"))))))
    mask = F.floor(F.col("number") / MASK_BITS).alias("mask")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % MASK_BITS)
    table = (known.groupBy("gram", mask).agg(F.bit_or(bit).alias("bits"))
             .select(F.explode(gram_slots("gram")).alias("slot"), "mask", "bits")
             .groupBy("slot", "mask").agg(F.bit_or("bits").alias("bits")).toArrow())  # at most one row for each slot and mask
    masks[table["mask"].to_numpy(), table["slot"].to_numpy()] = table["bits"].to_numpy()
    return LanguageFilter(languages, masks)


def with_language(docs: DataFrame, text_col: str, model: LanguageFilter, name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` (``lang``, ``score``) predicted from the whole text.

    A null text or one without any letter is ``und`` with score 0; a text whose
    letters the model has never seen gets the most frequent language, also with
    score 0.  Rows and all other columns stay as they are.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return docs.withColumn(name, of(F.col(text_col)))
