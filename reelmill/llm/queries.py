"""Queries that run each corpus operator on a full table in a data folder and return compact rows."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm import (
    decontamination,
    language,
    line_templates,
    mixing,
    neighbours,
    repeats,
    sharding,
    simhash,
    token_files,
)
from reelmill.llm.inputs import (
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    table,
    get_tokenizer_path,
)
from reelmill.storage.scratch import Scratch, materialize

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a hash of the rest."""
    return repeats.remove_repeats(
        table(spark, sf_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = table(spark, sf_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )
    return plan.selectExpr(
        "doc.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 20% of documents held out."""
    held_out_expr = "crc32(string(doc_id)) % 5 = 0 AS held_out"
    docs = table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    model = language.train_language_model(
        docs.filter("NOT held_out"), get_tokenizer_path(PIECE_VOCABULARY)
    )
    predictions_df = language.identify_languages(docs.drop("lang"), model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 40 shards of nearly equal byte size."""
    docs = table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(text) AS crc"
    )
    return sharding.shard_documents(docs, shards=NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "coalesce(crc, 0) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that match at least 11 of 13 consecutive words of a benchmark item."""
    docs = table(spark, sf_dir, "documents")
    benchmark = table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "matching_words", "item_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group within Hamming distance 3."""
    docs = table(spark, sf_dir, "documents")
    return simhash.near_duplicate_groups(
        docs, shingle_words=3, max_distance=3
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each id divisible by 20."""
    embeddings = table(spark, sf_dir, "embeddings")
    index = materialize(neighbours.build_index(embeddings), "vantage-trees")
    return neighbours.nearest_neighbours(
        index, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    docs = table(spark, sf_dir, "documents")
    output_dir = Scratch(spark, "token-ids").path("files")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, end_id=2, by_words=True
    )
    stored_df = token_files.read_token_files(spark, output_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more distinct texts from each document."""
    cleaned_df = line_templates.drop_recurring_lines(table(spark, sf_dir, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", "text")
