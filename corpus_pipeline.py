"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the stage before it kept. ``run`` stores the result of
every stage as Parquet and rereads it, so that lost executors cost one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import language, mixing, near_dedup, packing, quality, runs
from revlake.session import stored
from revlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; keep all if the labels teach it nothing."""
    model = quality.learn(docs, read_table(spark, sf_dir, "labels"))
    if not model.weights:
        return docs
    scored = quality.with_quality(docs, model, out="_quality")
    return scored.where(F.col("_quality") >= runs.ACCEPT_QUALITY).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that lie too far from every known language, or have no letter.

    If no document names its language, all with a letter are kept.
    """
    found = language.with_language(docs, language.learn(docs))
    return found.where(~F.col("rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights; a document drawn in two epochs appears twice."""
    return mixing.mixed(docs, runs.mix_levels(), runs.MIX_WEIGHTS).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences."""
    return packing.packed(docs, runs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
