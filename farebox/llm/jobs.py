"""The operators applied to the stored tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    decontamination, language, licences, neighbours, paragraphs, piece_codec, pieces, scoring, simhash,
    surrogates, toxicity, urls, word_runs,
)
from farebox.llm.common import text_checksum
from farebox.sources.tables import read_table

#: Which sites and sections the page crawl may use.
PAGE_RULES = [("net/", urls.BLOCK), ("example.net/en/", urls.ALLOW),
              ("example.com/de/", urls.BLOCK), ("org/fr/", urls.ALLOW)]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every crawled page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "url", urls.url_rules(spark, PAGE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs, "doc_id", "text").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.pmod(text_checksum(F.col("doc_id")), F.lit(5)) == 0)
    model = language.learn_languages(docs.where("not held_out"), "text", "lang")
    return language.with_language(docs.select("doc_id", "held_out", "text"), "text", model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in documents, one row for each document and item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    items = read_table(spark, tables_dir, "benchmark")
    found = decontamination.with_passages(docs, "text", items, "item_id", "text")
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.item_id", "p.edits")


def document_scores(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.pmod(text_checksum(F.col("doc_id")), F.lit(10)) == 0).alias("held_out"))
    return scoring.score_texts(docs.withColumn("learn", ~F.col("held_out")), "text", "learn",
                               ["doc_id", "held_out"], pieces.load_pieces(vocabulary_file or piece_file()))


def document_piece_ids(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to exactly its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = pieces.load_pieces(vocabulary_file or piece_file())
    encoded = piece_codec.with_piece_ids(docs, "text", vocabulary)
    return piece_codec.with_piece_text(encoded, "ids", vocabulary, "decoded").select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), F.col("text").eqNullSafe(F.col("decoded")).alias("exact"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding",
                                         query_every=20)


def piece_file() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: str = "documents") -> DataFrame:
    """All documents, with personal data replaced by keyed surrogates."""
    docs = read_table(spark, tables_dir, "documents")
    return surrogates.replace_personal_data(docs, "text", key).withColumn("n_chars", F.length("text").cast("long"))


def document_repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text that occurs in several documents, and which occurrences deduplication removes.

    One row for each repeated paragraph (``paragraph``: its line) and, for
    passages that begin or end inside a line, for each shared run of words
    (``first_word``: where it begins).
    """
    docs = read_table(spark, tables_dir, "documents")
    whole = paragraphs.repeated_paragraphs(docs, "doc_id", "text")
    return whole.unionByName(word_runs.shared_runs(docs, "doc_id", "text"), allowMissingColumns=True).select(
        "doc_id", "paragraph", "first_word", "class_id", "removed")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in documents, one row for each document and licence."""
    docs = read_table(spark, tables_dir, "documents")
    return licences.find_licences(docs, "doc_id", "text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; the labels of a fifth of them are held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(text_checksum(F.col("doc_id")), F.lit(5)) == 0
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out), "doc_id", "text", "toxic")
    score = F.col("toxicity")
    return toxicity.with_toxicity(docs.withColumn("held_out", held_out), "text", model).select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
