"""Locate the input tables and tokenizer files for corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmill.storage.filesystem import join

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(tokenizer_dir, name))
