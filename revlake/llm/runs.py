"""Ready-to-run corpus queries: each takes ``(spark, base)`` and reads whole tables under ``base``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import (
    language,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    token_files,
    url_filter,
    warc,
)
from revlake.llm.common import held_out
from revlake.llm.tokens import read_tokenizer
from revlake.session import new_run_dir
from revlake.sources.tables import read_table

ACCEPT_QUALITY = 0.7

# Host, start of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

LONG_TOKENS = 2000
OTHER_LANGUAGES = "other"
# Weights of a domain among domains, and of a language within its domain; sources of a language weigh the same.
# Documents whose language is unknown or not listed share one weight, however many they are.
MIX_WEIGHTS = {
    ("long",): 0.6, ("short",): 0.4,
    ("long", "en"): 0.55, ("long", "de"): 0.15, ("long", "fr"): 0.15, ("long", "es"): 0.15, ("long", OTHER_LANGUAGES): 0.05,
    ("short", "en"): 0.55, ("short", "de"): 0.15, ("short", "fr"): 0.15, ("short", "es"): 0.15, ("short", OTHER_LANGUAGES): 0.05,
}


def mix_levels() -> dict[str, Column]:
    """The tree that documents are mixed by. Long texts stand in for a domain, which the table lacks."""
    size = mixing.estimated_tokens(F.col("text"))
    listed = sorted({path[1] for path in MIX_WEIGHTS if len(path) > 1})
    return {"domain": F.when(size >= LONG_TOKENS, "long").otherwise("short"),
            "lang": F.when(F.col("lang").isin(listed), F.col("lang")).otherwise(OTHER_LANGUAGES), "source": F.col("source")}


def tokenizer_file(name: str) -> str:
    """A public tokenizer's JSON text, from the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is well written, learned from three quarters of the labels."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    model = quality.learn(documents, read_table(spark, base, "labels"), ~held_out("doc_id"))
    return (quality.with_quality(documents, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= ACCEPT_QUALITY).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents with a known language."""
    documents = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.learn(documents, ~held_out("doc_id"))
    return (language.with_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of near copies of each document, and which one to keep."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids placed in training sequences of 1024, with a checksum of each piece."""
    pieces = packing.packed(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Documents written as compressed token files and read back, with their place in the corpus."""
    files = token_files.write_token_files(
        read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), new_run_dir(spark, "token-ids"))
    return token_files.read_token_files(files)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.search(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages written as web archives and read back, equal payloads stored once."""
    files = warc.write_archives(read_table(spark, base, "pages"), new_run_dir(spark, "warc"))
    return warc.read_archives(files)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Whole documents drawn to the target weights of length, language and source, with their domain, tokens and epoch."""
    documents = read_table(spark, base, "documents")
    levels = mix_levels()
    return (mixing.mixed(documents, levels, MIX_WEIGHTS)
            .select(*documents.columns, levels["domain"].alias("domain"), mixing.estimated_tokens(F.col("text")).alias("tokens"), "epoch"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Each page's URL judged by host and path rules."""
    return url_filter.judged(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because other documents repeat them, and a digest of the rest."""
    kept = line_dedup.without_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
