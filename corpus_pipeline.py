"""Build shuffled training shards from raw documents: `python corpus_pipeline.py <input dir> <new output dir>`.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage processes long texts without truncation,
leaves existing values unchanged, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from mastline.llm import decontamination, language, mixing, sharding, simhash
from mastline.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from mastline.session import session_builder
from mastline.sources.storage import write_and_reload


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on rows with a `lang` label and drop the documents it cannot classify.

    Texts that are null, empty or contain no letters are dropped. Filtering depends only on the text, so duplicate
    rows are kept or dropped together and nulls in other columns are ignored. If no row has a `lang` label, all texts
    containing a letter are kept.
    """
    return language.drop_rejected(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row per cluster of fingerprints within a Hamming distance of 3.

    The row with the smallest id is kept, with null ids ordered last and ties broken by row hash. Texts that are null
    or contain no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, while distinct rows with the same id
    or a null id are evaluated independently. The latent space is fitted on all benchmark and document passages.
    """
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target proportion.

    A document can appear up to three times with the same id. A null source is treated as a separate source. Texts
    with no words are dropped, and duplicate rows are sampled independently.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, SHARDS).documents(docs, place=None)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) pair to every row, including duplicates and rows with nulls.

    Existing `shard` and `slot` columns are overwritten.
    """
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to Parquet and reloading it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    sharding.write_shards(
        run_pipeline(session_builder().getOrCreate(), options.tables), options.output
    )
