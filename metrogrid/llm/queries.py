"""The operators applied to a folder of tables, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.llm import (bpe, contamination, fingerprints, languages, licenses, metric_tree, near_duplicates,
                           personal_data, quality, token_counts, vectors, warc)
from metrogrid.session import work_dir


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; `folder` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again, and give digests of both."""
    tokenizer = vocabulary("byte_bpe_50k.json")
    docs = _documents(spark, folder, "doc_id", "text").withColumn("text", _text())
    back = bpe.detokenize(bpe.tokenize(docs, tokenizer), tokenizer)
    return back.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(
        _documents(spark, folder, "doc_id", "text"), shingle_words=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of all documents; a source is a host, its languages are paths."""
    docs = _documents(spark, folder, "doc_id", "text", "source", "lang")
    models = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = quality.score(docs, models, F.col("source"), F.col("lang"))
    return scores.withColumn("kept", (F.col("poor") < 0.5) & (F.col("toxic") < 0.5))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of benchmark items."""
    return contamination.find_leaks(_documents(spark, folder, "doc_id", "text"),
                                    spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of all documents, and which exceed a context of `limit` tokens."""
    docs = _documents(spark, folder, "doc_id", "text")
    counted = docs.select("doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"),
                          token_counts.token_count_column(spark, F.col("text"), vocabulary("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, by a model that never sees a quarter of them."""
    docs = _documents(spark, folder, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language_column(
        spark, F.col("text"), languages.learn(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.languages").alias("languages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records, read the archives back, and describe each record."""
    files = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, "archives"))
    page = lambda name: F.substring(F.col(name), len(warc.ID_PREFIX) + 1, 40).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return warc.read_archives(spark, files).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and where it stands."""
    docs = _documents(spark, folder, "doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data_column(
        spark, F.col("text"), personal_data.learn(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    return found.select("doc_id", *[
        (F.size(base) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    compared = fingerprints.compare_with_edits(_documents(spark, folder, "doc_id", "text"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.printed(F.col("sketch")).alias("fingerprint"),
        fingerprints.printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        fingerprints.containment(F.col("sketch"), F.col("edited_sketch")).alias("contained_in_edited"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = _documents(spark, folder, "doc_id", "text")
    found = docs.select("doc_id", licenses.license_column(
        spark, F.col("text"), licenses.word_rarity(docs)).alias("found")).select("doc_id", "found.*")
    base = F.filter("places", lambda p: p["is_phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, against all others."""
    rows = vectors.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", scale=64)
    return metric_tree.highest_products(rows, rows.where("id % 20 = 0"), k=20)
