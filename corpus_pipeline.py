"""Convert raw documents to token IDs: filter, clean, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the input table
directory. All stages except the last preserve their input columns, regardless of column names.
Every stage returns empty output for empty input and handles texts of any length without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tellerlake.llm.boilerplate import remove_boilerplate
from tellerlake.llm.expressions import (
    ROW_COLUMN,
    pack_columns,
    unpack_columns,
    word_count,
)
from tellerlake.llm.jobs import SOURCE_WEIGHTS, load_vocabulary, read_table
from tellerlake.llm.mixing import mix_sources
from tellerlake.llm.quality_rules import apply_quality_rules
from tellerlake.llm.segmentation import sample_segmentations
from tellerlake.llm.simhash import drop_near_duplicates
from tellerlake.session import build_session
from tellerlake.sources.folders import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    quality_df, _ = apply_quality_rules(
        pack_columns(docs, text=col("text")), carry=[ROW_COLUMN]
    )
    return unpack_columns(quality_df.filter("kept"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``.

    All rows are preserved. Rows with a null source are treated as a single source.
    """
    cleaned_df = remove_boilerplate(
        pack_columns(docs, text=col("text"), source=col("source")), "source"
    )
    return unpack_columns(
        cleaned_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID (nulls last) in each group.

    Blank texts are treated as duplicates of each other.
    """
    _use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to match the target source weights.

    Upsampled rows keep their original ID. Rows with a null source are treated as a single source.
    """
    docs_with_size = pack_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return unpack_columns(mix_sources(docs_with_size, SOURCE_WEIGHTS, "size"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document by sampling two segmentations.

    Duplicate rows get identical segmentations. Null or empty text yields one segmentation with no token IDs.
    """
    _use_small_arrow_batches(spark)
    return sample_segmentations(docs, load_vocabulary())


def _use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB (Spark defaults to 64 MB), as each task holds several off-heap copies of a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 * 2**20))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids for training."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
