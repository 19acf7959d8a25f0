"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, so null metadata and extra columns pass through, and empty input yields empty output. Each
result is materialized to shared storage, so losing an executor only requires recomputing part of one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.personal_data import mask_personal_data
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.queries import build_line_model, read_corpus, build_training_pieces
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.tasks import freeing_shuffles
from shoptrail.runtime import build_session, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs, build_line_model(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Blank texts are not deduplicated."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more. Keep all rows, even if their text becomes empty."""
    return _recompute_n_chars(remove_repeats(docs))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with placeholders. Keep all rows."""
    return _recompute_n_chars(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks packed into 2048-token sequences. Null text is treated as empty."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet, and perhaps labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
