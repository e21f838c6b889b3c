"""Predefined corpus queries. Each applies one operator to a full table stored at `<folder>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from mastline.llm import (
    decontamination,
    embeddings,
    language,
    mixing,
    ngram_model,
    sharding,
    simhash,
    urls,
)
from mastline.llm.documents import is_in_fold
from mastline.llm.encoding import read_tokenizer
from mastline.llm.token_files import write_token_files
from mastline.sources.storage import new_folder

SHARDS = 16
SOURCE_WEIGHTS = mixing.round_robin_weights([5, 2, 1])
URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate vectors within each label at cosine similarity 0.98, and flag the one to keep per group."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(4, 2)
    model = language.train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language.predict_language("text", model).alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document with round-robin source weights of 5, 2 and 1."""
    return mixing.mix_sources(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, SHARDS
    ).usage()


def token_file_digests(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token files, by default to the shared folder, then read back and checksum each document."""
    docs = read_table(spark, folder, "documents")
    tokenizer = read_tokenizer("word_bpe_49k.json")
    files = write_token_files(
        docs, output_path or new_folder(spark, "token-files"), tokenizer, end_id=1
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and identify the matching item."""
    docs = read_table(spark, folder, "documents")
    return decontamination.flag_contaminated(
        docs,
        decontamination.find_benchmark_matches(
            docs, read_table(spark, folder, "benchmark")
        ),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance at most 3)."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    ).select(
        "key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def url_verdicts(
    spark: SparkSession, folder: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, by a rule or by decision trees trained on `labelled` or the rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.classify_urls(pages, URL_RULES, labelled).drop("url")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's n-gram log probability, with a seventh of the documents `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(7, 2)
    model = ngram_model.train_ngram_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    scores = ngram_model.score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into sixteen shards with equal row counts."""
    content = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
