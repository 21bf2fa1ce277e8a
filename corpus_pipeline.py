"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains `documents.parquet` and `benchmark.parquet`. Each stage's output is written
to the shared checkpoint folder and read back by the next stage, so losing an executor never
recomputes an earlier stage. Nulls, duplicate rows and empty tables are handled as documented by
each operator, and every stage preserves all of its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm import decontamination, language, mixing, sharding, simhash
from reelmill.llm.inputs import PIECE_VOCABULARY, table, get_tokenizer_path
from reelmill.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from reelmill.session import session_builder
from reelmill.storage.scratch import Scratch

# Keep a document if one language is at least as likely as all others combined, including unknown.
MIN_LANGUAGE_SCORE = 0.5
# Each shard is written by a single task, so a larger corpus gets more shards, not larger ones.
SHARD_BYTES = 2**30


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop unidentified documents."""
    model = language.train_language_model(docs, get_tokenizer_path(PIECE_VOCABULARY))
    return language.drop_unidentified(docs, model, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight."""
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, sharding by language, source and text features."""
    dimensions = [
        sharding.categorical_dimension("lang"),
        sharding.categorical_dimension("source"),
        *sharding.TEXT_FEATURES,
    ]
    return sharding.shard_documents(
        docs, dimensions, SHARD_BYTES, min_shards=NUM_SHARDS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, data_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous = checkpoint
        checkpoint = scratch.save(stage(spark, docs, data_dir))
        if previous:
            scratch.release(previous)
        docs = checkpoint.rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    sharding.write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
