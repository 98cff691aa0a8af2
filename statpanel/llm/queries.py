"""The corpus operators applied to a folder of Parquet tables.

Each function takes a session and the folder and reads whole tables:
``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding, label), ``pages`` (page_id, url, html) and ``labels`` (doc_id, quality).
Long results are returned as digests, so that they can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.bpe import decode_tokens, encode_texts, vocabulary_json
from statpanel.llm.centroids import cluster_vectors
from statpanel.llm.domain_score import score_domain
from statpanel.llm.hard_negatives import mine_hard_negatives
from statpanel.llm.language import fit_language_model, predict_language
from statpanel.llm.lines import without_repeated_lines
from statpanel.llm.main_text import extract_main_text, train_page_model
from statpanel.llm.mixing import mix_sources
from statpanel.llm.near_duplicates import near_duplicate_groups
from statpanel.llm.neighbours import nearest_neighbours
from statpanel.llm.repeats import without_repeats


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors found nearest to every hundredth vector."""
    table = _table(spark, sf_dir, "embeddings")
    found = nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0), k=10)
    return found.select("query_id", "rank", "vec_id", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, sf_dir, "pages"), train_page_model())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def domain_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good, against all documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_domain(docs, _table(spark, sf_dir, "labels").where("quality = 1").select("doc_id"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents after removing every word in a 35-word passage that also stands elsewhere."""
    kept = without_repeats(_table(spark, sf_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reading order in which small sources occur up to four times."""
    return mix_sources(_table(spark, sf_dir, "documents"), max_repeats=4.0, carry=("doc_id", "source"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    vocabulary = vocabulary_json()
    decoded = decode_tokens(encode_texts(_table(spark, sf_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join("token_ids", ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.where("not held_out"))
    return predict_language(docs, model, carry=("held_out",)).select("doc_id", "held_out", "lang_pred", "score")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents after removing every line that also stands in an earlier one."""
    kept = without_repeated_lines(_table(spark, sf_dir, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("kept")).alias("kept_sha256"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with a seventh of the labels moved on by one."""
    table = _table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table.withColumn("label", label), F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all vectors, with the distance of each to its centroid."""
    return cluster_vectors(_table(spark, sf_dir, "embeddings"), k=8, rounds=10)
