"""Prepare a corpus for language-model training: filter, de-duplicate, mix and pack documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last keep the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.exact_copies import group_copies
from postpulse.llm.language import identify_languages
from postpulse.llm.mixing import mix_sources
from postpulse.llm.near_copies import near_copies
from postpulse.llm.packing import BYTE_TOKENIZER, pack_texts
from postpulse.llm.tokens import tokenizer_path
from postpulse.operators.materialize import cut


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without letters or like no language go.

    Where no document has a usable label, all those with letters stay.
    """
    known = identify_languages(docs).filter(~F.col("rejected")).select("doc_id")
    return docs.join(known, "doc_id", "left_semi").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; of repeated rows with one doc_id, one stays."""
    kept = group_copies(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_copies(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for, at least once."""
    return docs.join(mix_sources(docs).select("doc_id"), "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2,048."""
    return pack_texts(docs, tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("identify language", keep_identified),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
