"""Jobs that apply the text operators to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import (bpe, hard_negatives, multi_index, ngram_join, quality_classifier, quality_rules, ranked_search,
                        source_mixing, token_counts, token_files, vector_search)
from fxlake.llm.tables import read_table
from fxlake.session import shared_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_ID = 1
HELD_OUT_FOLDS = 5
PASS_SCORE = 0.3
#: Long texts count half as much as short ones, English twice as much as any other language.
MIX_WEIGHTS = {("long",): 1.0, ("short",): 2.0, ("long", "en"): 2.0, ("short", "en"): 2.0}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again:
    the number of tokens and digests of the ids and of the decoded text."""
    path = tokenizer_file(BYTE_TOKENIZER)
    ids = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    decoded = ids.withColumn("decoded", bpe.decode(F.col("ids"), path))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdicts of every document."""
    rows = quality_rules.ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = quality_rules.passes("base")
    return rows.select("doc_id", *[f"quality.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       (~base).alias("base_failed"), (base & quality_rules.passes("v2")).alias("kept"), "quality.failures")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                         token_counts.count_tokens(F.col("text"), tokenizer_file(BYTE_TOKENIZER)).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mix_path(docs: DataFrame) -> list[Column]:
    """A document's place among the sources: long or short text, language, source."""
    return [F.when(F.length("text") >= 10_000, "long").otherwise("short"), docs["lang"], docs["source"]]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that length classes, languages and sources meet their
    target weights; scarce sources are read up to twice."""
    docs = read_table(spark, data_dir, "documents")
    return source_mixing.mix(docs, mix_path(docs), MIX_WEIGHTS, epochs=2, tokenizer=tokenizer_file(BYTE_TOKENIZER))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as one token stream in Arrow files and list them as read back."""
    folder = shared_dir(spark, "token-files")
    manifest = token_files.write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer_file(WORD_TOKENIZER), END_ID)
    return token_files.read_documents(manifest, folder)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document from a model fitted on labelled ones.

    A fifth of the documents, by the checksum of their ids, is held out from
    fitting.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT_FOLDS
    labels = read_table(spark, data_dir, "labels").where(fold != 0).groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = quality_classifier.train(labels, docs)
    return docs.select("doc_id", (fold == 0).alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector,
    in whole numbers of a 64th."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(vector_search.usable(F.col("embedding")))
    whole = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("bigint")).alias("vector"))
    found = vector_search.top_k(whole.where("id is not null"), whole.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector for each of its five best positives,
    scored in whole numbers of a 256th.

    Every seventh vector takes part with the next of the ten labels, as rows that were labelled wrongly.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("bigint")
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("bigint"))
    rows = read_table(spark, data_dir, "embeddings").where(vector_search.usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives.mine(rows, rows.where("id % 50 = 0"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector, by Euclidean distance."""
    usable = vector_search.usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = read_table(spark, data_dir, "embeddings").where(usable).select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    found = multi_index.nearest(rows, rows.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the terms of every benchmark item."""
    return ranked_search.search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
