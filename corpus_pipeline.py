"""From raw documents to training tokens, in stages.

Each stage takes what its predecessor kept and returns documents with the same
columns; the last returns piece ids.  Between stages the documents are written
as Parquet to the shared checkpoint folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.common import documents
from shoppulse.llm.contamination import find_benchmark_items
from shoppulse.llm.language_id import identify, train
from shoppulse.llm.near_duplicates import near_duplicates
from shoppulse.llm.piece_tokenizer import encode_pieces, fit_probabilities, load_vocabulary
from shoppulse.llm.repeated_lines import drop_repeated_lines
from shoppulse.sources.intermediate import stored
from shoppulse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told.

    Without any document that names its language nothing can be judged, and all stay.
    """
    model = train(docs)
    return identify(docs, model).where("accepted").select(*docs.columns) if model else docs


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that many documents share in one of them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids and the three best segmentations of each document."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs, fit_probabilities(docs, vocabulary))


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
