"""Locate and read the vocabulary files of public tokenizers."""

import os
import posixpath

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"


def read_vocabulary(
    spark: SparkSession, name: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The directory can be a local path or any URI that Spark can read. Executors do not need access
    to it, because operators ship the file contents to them.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    path = posixpath.join(directory, name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()
