"""Licence statements in texts, recognised as sequences of known sentences.

Texts are cut into sentences, these are brought to a plain form, and each
known sentence becomes an identifier.  A licence is stated where the
identifiers of one of its rules follow each other in order, with any other
text between them.  A sentence that grants a licence by name ("this work is
licensed under ...") has an identifier for each licence it names.  The known
wordings are English.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import save_step

#: Opening words of licence sentences in plain form, by identifier.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "neither the name of",
    "bsd-as-is": "this software is provided by the copyright holders and contributors as is",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0-name": "to the extent possible under law",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "zlib-as-is": "this software is provided as is without any express or implied warranty",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "apache-2-title": "apache license version 2.0 january 2004",
    "gpl-2-title": "gnu general public license version 2 june 1991",
    "gpl-3-title": "gnu general public license version 3 29 june 2007",
    "lgpl-2.1-title": "gnu lesser general public license version 2.1 february 1999",
    "lgpl-3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl-3-title": "gnu affero general public license version 3 19 november 2007",
}
#: Words after which a sentence names the licence that it grants, unless they are denied.
GRANT = (r"(?<!\bnot )(?<!\bnot be )(?<!\bnever )(?<!\bno longer )\b(?:(?:licen[cs]ed|released|(?:re)?distributed?|published|"
         r"provided|offered|shared|available|modif(?:y|ied)|cop(?:y|ied)|used?)(?: \p{L}+){0,4}? under"
         r"|subject to|covered by|governed by|bound by|spdx license identifier)\b")
#: Words after which other licences are only compared or referred to.
ASIDE = r" (?:which|unlike|not|instead|rather|compatible|see)\b.*"
CC = r"\b(?:creative commons|cc)(?: licen[cs]e)? (?:attribution|by)"
NC, SA, ND = r" (?:non ?commercial|nc)\b", r" (?:share ?alike|sa)\b", r" (?:no ?deriv\p{L}*|nd)\b"
CC_END = rf"\b(?!{NC}|{SA}|{ND})"
CC_VERSIONS = ["", "1.0", "2.0", "2.5", "3.0", "4.0"]
#: Usual names of licences in plain form, and the versions that are told apart ("" where none is named).
NAMES = {
    "Apache": (r"\b(?:apache(?: software)?|asl)", ["", "2.0"]),
    "GPL": (r"(?<!lesser )(?<!library )(?<!affero )\b(?:general public|gnu public|gpl)", ["", "1.0", "2.0", "3.0"]),
    "LGPL": (r"\b(?:(?:lesser|library) general public|lgpl)", ["", "2.0", "2.1", "3.0"]),
    "AGPL": (r"\b(?:affero general public|agpl)", ["", "3.0"]),
    "MPL": (r"\b(?:mozilla public|mpl)", ["", "1.0", "1.1", "2.0"]),
    "EPL": (r"\b(?:eclipse public|epl)", ["", "1.0", "2.0"]),
    "EUPL": (r"\b(?:european union public|eupl)", ["", "1.0", "1.1", "1.2"]),
    "BSL": (r"\bboost software", ["", "1.0"]),
    "CC-BY": (CC + CC_END, CC_VERSIONS), "CC-BY-SA": (CC + SA + CC_END, CC_VERSIONS),
    "CC-BY-ND": (CC + ND + CC_END, CC_VERSIONS), "CC-BY-NC": (CC + NC + CC_END, CC_VERSIONS),
    "CC-BY-NC-SA": (CC + NC + SA, CC_VERSIONS), "CC-BY-NC-ND": (CC + NC + ND, CC_VERSIONS),
}
#: Names of licences without versions.
FIXED_NAMES = {
    "MIT": r"\b(?:mit|expat)(?= licen[cs]e| expat| and\b| or\b| at your\b|$)",
    "ISC": r"\bisc(?= licen[cs]e| and\b| or\b| at your\b|$)",
    "BSD-3-Clause": r"\bbsd (?:3|three) clause|\b(?:3|three) clause bsd|\b(?:new|modified|revised) bsd",
    "BSD-2-Clause": r"\bbsd (?:2|two) clause|\b(?:2|two) clause bsd|\bsimplified bsd|\bfreebsd licen[cs]e",
    "BSD": r"(?:^|\b(?:the|an?|or|and)) bsd licen[cs]e",
    "Zlib": r"\bzlib(?: libpng)?(?= licen[cs]e| and\b| or\b|$)",
    "Unlicense": r"\bunlicense\b",
    "CC0-1.0": r"\bcc ?0\b|\bcreative commons zero\b",
}
#: What may stand between a licence's name and its version, and the version.
VERSION = r"(?:(?: (?:licen[cs]es?|[al]?gpl|mpl|eupl|version|ver|v)){0,4} ?v?(\d+(?:\.\d+)*)|\b)"
#: Licence and the sentences that state it, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]), ("ISC", ["isc-grant", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("Unlicense", ["unlicense"]), ("CC0-1.0", ["cc0-name"]),
    ("BSL-1.0", ["boost-grant"]), ("Zlib", ["zlib-as-is", "zlib-grant"]), ("Apache-2.0", ["apache-2-title"]),
    ("GPL-2.0", ["gpl-2-title"]), ("GPL-3.0", ["gpl-3-title"]), ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]), ("AGPL-3.0", ["agpl-3-title"]),
    *[(name, [f"named {name}"]) for name in FIXED_NAMES],
    *[(f"{name}-{v}".rstrip("-"), [f"named {name}-{v}"]) for name, (_, versions) in NAMES.items() for v in versions],
]
#: Rules that a longer rule replaces where both fit, by their places in ``RULES``.
REPLACED = [(i, j) for i, (_, long) in enumerate(RULES) for j, (_, short) in enumerate(RULES) if set(short) < set(long)]
#: A word of every known sentence; texts without any of them are passed over.
SIGN = (r"(?i)licen[cs]e|copyright|permission|warranty|redistribut|public domain|neither the name|under law"
        r"|gpl|creative\s+commons|\bcc[ -]?(?:by|0)|(?:under|to|by)\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?"
        r"(?:mit|expat|isc|apache|asl|mpl|mozilla|epl|eupl|eclipse|boost|zlib|bsd|new|modified|revised|simplified|[23]|two|three)\b")


#: Marks of comments and quotations at the start of a line.
LINE_MARKS = r"(?m)^[ \t]*+(?:(?:#++|//++|--++|;++|%++|>++|<!--++|(?:rem|REM|dnl)\b)[ \t]*+){1,3}"
#: A line such as "License: MIT" in a package description.
LICENCE_FIELD = r"(?mi)^[ \t]*+licen[cs]e:[ \t]++(\S[^\n]*+)"
#: The opening of a block comment, and the asterisks that begin the lines after it.
BLOCK_MARKS = r"/\*++|(?!\A)\G([^\n]*+\n)[ \t]*+\*++/?"
#: A line break before a capital, unless it parts the name of a licence.
LINE_END = (r"(?<!\b(?:the|an?|of|under|GNU|General|Lesser|Public|Creative|Commons|Apache|Mozilla|MIT|BSD)\r?)"
            r"\n(?=[ \t]*[A-Z*-])(?![ \t]*Version\b)")


def plain_sentences(text: F.Column) -> F.Column:
    """The sentences of a text, lower-cased, as words and numbers with single spaces, without comment marks."""
    unmarked = F.regexp_replace(F.regexp_replace(text, BLOCK_MARKS, "$1"), LINE_MARKS, "")
    unmarked = F.regexp_replace(unmarked, LICENCE_FIELD, "SPDX-License-Identifier: $1\n")
    cut = F.split(unmarked, r"(?<=[.!?;:])(?<!\b[vV]\.)(?<!-Identifier:)[ \t\r\n]+|\n[ \t\r]*\n|" + LINE_END)
    return F.transform(cut, lambda sentence: F.trim(F.regexp_replace(
        F.regexp_replace(F.lower(sentence), r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\d.]+", " ")))


def granted_names(plain: F.Column) -> F.Column:
    """What a plain sentence says after granting a licence; null where it grants none."""
    granted = F.regexp_replace(F.regexp_extract(plain, GRANT + "(.*)", 1), ASIDE, "")
    granted = F.regexp_replace(granted, r" as published by the free software foundation(?: either)?(?= version)", "")
    # "version 2 of the X license" is read as "X license 2".
    granted = F.regexp_replace(
        granted, r"\bversion (\d[\d.]*) of the (?!licen)((?:\p{L}+ ){0,4}?(?:licen[cs]e|[al]?gpl))\b", "$2 $1")
    return F.when(plain.rlike(GRANT), granted)


def named_licences(granted: F.Column) -> F.Column:
    """Identifiers of the licences named in the result of ``granted_names``."""
    fixed = [F.when(granted.rlike(pattern), F.lit(f"named {name}")) for name, pattern in FIXED_NAMES.items()]

    def versions(name: str, pattern: str) -> F.Column:
        return F.transform(F.regexp_extract_all(granted, F.lit(pattern + VERSION), F.lit(1)), lambda v: F.concat(
            F.lit(f"named {name}-"), v, F.when(v.rlike(r"^\d+$"), ".0").otherwise("")))

    return F.when(granted.isNotNull(), F.concat(
        F.array_compact(F.array(*fixed)), *[versions(name, pattern) for name, (pattern, _) in NAMES.items()])).otherwise(
        F.array().cast("array<string>"))


def _known_sentences(spark: SparkSession) -> DataFrame:
    """Identifiers of sentences by opening; those of named licences stand for themselves."""
    named = {s: s for _, rule in RULES for s in rule if s not in SENTENCES}
    return spark.createDataFrame(list((SENTENCES | named).items()), "sentence string, opening string")


def find_licences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The licences that each text states.

    Returns ``id_col``, ``licence``, and ``sentence``, the number (from 1) of
    the sentence where the statement starts; a licence stated several times in
    a text is returned once, where it first starts.  Texts that are null, empty
    or state no licence have no row; repeated rows are examined each.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    signed = docs.where(F.col(text_col).rlike(SIGN)).select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    lengths = sorted({len(v.split()) for v in SENTENCES.values()})
    sentences = signed.select("id", "row", F.posexplode(plain_sentences(F.col("text"))).alias("place", "plain"))
    sentences = sentences.withColumn("granted", granted_names(F.col("plain")))
    unnumbered = F.regexp_replace("plain", r"^[\d. ]+", "")
    openings = sentences.select("id", "row", "place", F.explode(F.concat(
        F.array(*[F.substring_index(unnumbered, " ", n) for n in lengths]), named_licences(F.col("granted")))).alias("opening"))
    known = openings.distinct().join(F.broadcast(_known_sentences(spark)), "opening")
    found = save_step(known.select("id", "row", "place", "sentence"), "licence-sentences")
    steps = spark.createDataFrame([(n, licence, len(rule), i, s)
                                   for n, (licence, rule) in enumerate(RULES) for i, s in enumerate(rule)],
                                  "rule int, licence string, steps int, step int, sentence string")
    hits = found.join(F.broadcast(steps), "sentence")
    # Each step is matched at its first place after the step before it; a text has few licence sentences.
    places = (hits.groupBy("id", "row", "rule", "licence", "steps")
              .agg(F.array_sort(F.collect_set(F.struct("place", "step"))).alias("seen")))
    start = F.struct(F.lit(0).alias("done"), F.lit(None).cast("int").alias("first"))
    walk = F.aggregate("seen", start, lambda at, x: F.when(x["step"] == at["done"], F.struct(
        (at["done"] + 1).alias("done"), F.coalesce(at["first"], x["place"]).alias("first"))).otherwise(at))
    stated = places.withColumn("walk", walk).where(F.col("walk.done") == F.col("steps"))
    replaced = spark.createDataFrame(REPLACED, "longer int, rule int")
    shorter = stated.select("row", F.col("rule").alias("longer")).join(F.broadcast(replaced), "longer").select("row", "rule")
    return (stated.join(shorter, ["row", "rule"], "left_anti")
            .groupBy("id", "row", "licence").agg(F.min("walk.first").alias("first"))
            .select(F.col("id").alias(id_col), "licence", (F.col("first") + 1).alias("sentence")))
