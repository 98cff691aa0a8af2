"""From raw documents to tokens for training: five stages, each written as Parquet.

A stage is a function of (session, documents, folder of tables). All but the
last return the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.bpe import encode_texts, vocabulary_json
from statpanel.llm.language import UNKNOWN, fit_language_model, predict_language
from statpanel.llm.mixing import mix_sources
from statpanel.llm.near_duplicates import one_of_each_group
from statpanel.llm.repeats import without_repeats
from statpanel.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that have none; null texts and texts without a letter are in no language and go."""
    predicted = predict_language(docs, fit_language_model(docs), carry=("text", "lang", "source", "n_chars"))
    named = predicted.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return named.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that also stand elsewhere; documents of nothing else go."""
    cut = without_repeats(docs, carry=("text", "lang", "source"))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    left = cut.where("n_removed < n_words").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources up to four times and put all in reading order."""
    mixed = mix_sources(docs, max_repeats=4.0, carry=("doc_id", "text", "lang", "source", "n_chars"))
    return mixed.orderBy("read_order").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with the public byte-level BPE vocabulary."""
    encoded = encode_texts(docs, vocabulary_json(), carry=("lang", "source"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", single_copies),
    ("repeated passages", own_passages),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results lie in the cluster's checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
