"""Prepares the stored documents as training data, stage by stage.

Every stage reads what the one before it kept: documents in a known language,
one of each group of near copies, none with benchmark passages, personal data
replaced, and at last the piece ids of their texts.  Each stage's result is
written as Parquet in the shared work folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, language, piece_codec, pieces, simhash, surrogates
from farebox.llm.common import free_name, save_step
from farebox.llm.jobs import piece_file
from farebox.sources.tables import read_table

#: Key of the surrogates for personal data.
SURROGATE_KEY = "documents"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without text or letters go."""
    model = language.learn_languages(docs, "text", "lang")
    found = free_name(docs, "_language")
    return (language.with_language(docs, "text", model, found)
            .where(F.col(f"{found}.lang") != language.UNKNOWN).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, "doc_id", "text")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = free_name(docs, "_passages")
    items = read_table(spark, sf_dir, "benchmark")
    return (decontamination.with_passages(docs, "text", items, "item_id", "text", found)
            .where(F.size(found) == 0).select(*docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, "text", SURROGATE_KEY).withColumn(
        "n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, in place of its text."""
    return piece_codec.with_piece_ids(docs, "text", pieces.load_pieces(piece_file())).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of near copies", keep_one_of_near_copies),
    ("no benchmark passages", drop_benchmark_passages),
    ("personal data replaced", replace_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
