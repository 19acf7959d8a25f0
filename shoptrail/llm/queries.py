"""Queries that run each operator with its production settings on a full table in a data directory.

The directory contains ``documents.parquet``, plus ``labels.parquet`` or ``pages.parquet`` for some queries. Results
contain digests instead of long texts, so that runs are easy to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    to_json,
    transform,
    zeroifnull,
)

from shoptrail.llm.crf import ChainCrf
from shoptrail.llm.hilbert import assign_hilbert_shards
from shoptrail.llm.languages import fit_language_model, identify_languages
from shoptrail.llm.main_text import extract_main_text
from shoptrail.llm.near_duplicates import find_duplicate_groups
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.personal_data import PII_KINDS, find_personal_data
from shoptrail.llm.piece_transducer import PieceCodec
from shoptrail.llm.quality import PRIOR_MODEL, fit_line_model, judge_quality
from shoptrail.llm.repeats import mark_repeats
from shoptrail.llm.sketches import scaled_sketch
from shoptrail.runtime import staged
from shoptrail.sources import folders


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_line_model(docs: DataFrame, data_dir: str) -> ChainCrf:
    """Fit the line classifier on the labels in ``data_dir``, or return ``PRIOR_MODEL`` if there are none."""
    if not folders.exists(docs.sparkSession, f"{data_dir}/labels.parquet"):
        return PRIOR_MODEL
    return fit_line_model(docs, read_corpus(docs.sparkSession, data_dir, "labels"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece with its token ``ids`` and their checksum."""
    pieces = pack_documents(
        docs, _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered for pruning by language, source and size."""
    size = (zeroifnull(octet_length("text")).cast("long") + 16).alias("size")
    checksum = crc32(_text().cast("binary")).alias("text_crc32")
    metadata = staged(
        read_corpus(spark, data_dir).select("doc_id", size, checksum, "lang", "source")
    )
    assignments = assign_hilbert_shards(
        metadata, ["lang", "source", "size"], shards, ties=["doc_id", "text_crc32"]
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, scale: int = 8
) -> DataFrame:
    """Compute a ``sketch`` of each document that can be stored for later similarity comparisons."""
    return _texts(spark, data_dir).select(
        "doc_id", scaled_sketch("text", scale).alias("sketch")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans that repeat an earlier 100-byte passage, their size, and a digest of the rest."""
    marked = mark_repeats(_texts(spark, data_dir))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        to_json("repeated_spans").alias("removed_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its line labels, and whether it passes the quality filter."""
    docs = _texts(spark, data_dir)
    return judge_quality(docs, build_line_model(docs, data_dir)).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts by kind and a digest of the unobfuscated ones."""
    detections = find_personal_data(_texts(spark, data_dir))
    plain_spans = F.filter("spans", lambda span: span["is_plain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    codec = PieceCodec(
        spark, _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    encoded = _texts(spark, data_dir).withColumn("ids", codec.encode("text"))
    round_trips = codec.decode("ids").eqNullSafe(col("text")).alias("round_trips")
    n_tokens = zeroifnull(array_size("ids")).cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", round_trips)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(_texts(spark, data_dir), tokenizer_dir).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return find_duplicate_groups(_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-similarity matches. A third are held out from training."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("nearest_language").alias("lang_pred"),
        col("cosine").alias("score"),
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _text() -> Column:
    return coalesce("text", lit(""))


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
