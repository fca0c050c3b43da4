"""The corpus pipeline: from raw documents to packed training sequences, one operator per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, shared_folder
from tillroll.llm.packing import pack_documents
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.substrings import remove_repeats
from tillroll.llm.toxicity import THRESHOLD, fit_grammar, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, by a grammar learned from the labelled ones among them."""
    grammar = fit_grammar(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, grammar).where(F.col("toxicity") < THRESHOLD).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    groups = near_duplicates(docs, shingle=3, distance=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that earlier ones hold; those left without a word go."""
    cut = remove_repeats(docs, min_words=13).where("n_removed < n_words or n_words = 0")
    cut = cut.select("doc_id", F.col("text").alias("cut_text"), "n_removed")
    joined = docs.drop("text", "n_chars").join(cut, "doc_id")
    columns = {"text": F.col("cut_text"), "n_chars": F.length("cut_text").cast(docs.schema["n_chars"].dataType)}
    return joined.withColumns(columns).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens placed in sequences of 1,024 tokens."""
    return pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each writes its result to the shared checkpoint folder for the next."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
