"""Prepare a text corpus: each stage works on what the stage before it has kept.

``STAGES`` lists (name, function). A function takes (spark, docs, data_dir) and returns a table;
all but the last return the columns of ``documents``. ``run`` writes each result to the session's
shared work folder and reads it again for the next stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm import byte_bpe, decontaminate, quality, repeats, simhash
from fareflow.llm.columns import read
from fareflow.llm.components import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group, the one with the smallest id."""
    return simhash.keep_first_of_groups(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold."""
    return repeats.drop_repeats(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids in place of their texts."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, vocabulary).drop("decoded")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
