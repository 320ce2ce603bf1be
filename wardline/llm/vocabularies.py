"""Locate and read tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from wardline.sources.files import Location

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{directory}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a Hadoop URI or a local path on the driver."""
    return (
        Location(spark, path).read() if "://" in str(path) else Path(path).read_bytes()
    )
