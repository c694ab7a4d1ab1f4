"""Jobs that run the text operators with production parameters on a directory of Parquet tables.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, quality and toxic for
a subset of the documents; ``pages`` has page_id, url and html.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tellerlake.llm.boilerplate import html_to_text, remove_boilerplate
from tellerlake.llm.expressions import text_or_empty, word_count
from tellerlake.llm.mixing import cyclic_weights, mix_sources
from tellerlake.llm.quality_classifier import classify_quality
from tellerlake.llm.quality_rules import apply_quality_rules
from tellerlake.llm.segmentation import sample_segmentations
from tellerlake.llm.simhash import find_near_duplicate_groups
from tellerlake.llm.substrings import remove_repeated_passages
from tellerlake.llm.toxicity import fit_toxicity, score_toxicity
from tellerlake.llm.urls import url_host
from tellerlake.llm.vocabulary import Vocabulary
from tellerlake.sources.folders import materialize

SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending clauses. Holds out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "clauses"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words each document contributes."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(doc_sizes, SOURCE_WEIGHTS, "size", keep_omitted=True)
    n_copies = count("copy_no")
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(
        (n_copies * col("size")).alias("taken"), n_copies.alias("copies")
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each web page and remove per-host boilerplate lines."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", url_host("url").alias("host"), html_to_text("html").alias("text")
    )
    return remove_boilerplate(texts, "host")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count and a hash of its remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two different tokenizations of each document for subword regularisation."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply weakly supervised quality rules and return each document's result with its counts and votes."""
    results, _ = apply_quality_rules(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability", "votes"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a trained classifier. Holds out 20% of the labels."""
    scores, _ = classify_quality(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )
    return scores.select(*_prediction_columns(QUALITY_THRESHOLD))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        _is_held_out().alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
