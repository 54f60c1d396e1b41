"""From raw documents to training tokens.

Each stage takes the documents that the stage before kept: language
identification, near-duplicate removal, benchmark decontamination, redaction of
personal data, and BPE encoding. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.llm import bpe, contamination, languages, near_duplicates, personal_data
from metrogrid.llm.checkpoints import id_set
from metrogrid.llm.queries import vocabulary
from metrogrid.session import work_dir


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose languages are known, however many they mix. Null texts and
    texts without letters go."""
    model = languages.learn(docs)
    found = docs.withColumn("_language", languages.language_column(spark, F.col("text"), model))
    return found.where(F.col("_language.lang") != languages.UNDETERMINED).drop("_language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id,
    and one row of each id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    rest = docs.join(id_set(groups.where(~F.col("kept")).select("doc_id")), "doc_id", "left_anti")
    again = id_set(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return rest.select(docs.columns)
    return rest.join(again, "doc_id", "left_anti").unionByName(
        rest.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = contamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(id_set(leaks.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; `n_chars` follows the text."""
    model = personal_data.learn(docs)
    redacted = docs.withColumn("text", personal_data.redact_column(spark, F.col("text"), model))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with `token_ids` and `n_tokens` in place of the text."""
    tokens = bpe.tokenize(docs, vocabulary("byte_bpe_50k.json"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table, each stored before the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
