"""Predefined queries that run each operator over a full corpus.

Each query takes a Spark session and the directory containing the ``documents``, ``pages``,
``benchmark`` and ``labels`` tables. It returns one row per input row, with long outputs reduced to
digests so that runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cellferry.llm.bpe import encode_texts
from cellferry.llm.decontamination import find_contamination
from cellferry.llm.language import train_language_model
from cellferry.llm.line_rules import apply_quality_rules
from cellferry.llm.main_text import extract_main_text
from cellferry.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cellferry.llm.quality_model import train_quality_model, with_statistics
from cellferry.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from cellferry.llm.substrings import remove_repeated_passages
from cellferry.llm.vocabulary import Vocabulary
from cellferry.llm.warc import WarcArchive
from cellferry.sources.files import Location, materialize, new_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def load_default_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the 50,000-merge byte-level BPE vocabulary from the ``TOKENIZER_DIR`` directory."""
    return Vocabulary(spark, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the checksum of ``doc_id`` assigns the document to ``fold``, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-gram, and hash the remaining text."""
    cleaned = remove_repeated_passages(_read_document_texts(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with benchmark items, flagging 5% or more as contaminated."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_document_texts(spark, data_dir), benchmark, ngram=13, min_hit_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    Documents with a null id are excluded from both the training set and the held-out set.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions = train_language_model(docs.where(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third from training.

    Multiple labels for the same document are averaged before training.
    """
    held_out = _in_fold(1, n_folds=3)
    doc_stats = materialize(
        with_statistics(_read_document_texts(spark, data_dir)).drop("text")
    )
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = train_quality_model(
        doc_stats.join(
            labels.groupBy("doc_id").agg(avg("quality").alias("quality")), "doc_id"
        )
    )
    return model.score(doc_stats).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, and return the records read back."""
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), new_scratch_folder(spark, "warc"), "pages"
    )
    return archive.records(archive.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for base rules and spans for all rules.

    A span covers a rule's full match, so for an assignment it starts at the secret's name. Spans are
    sorted by that start offset, then by rule order.
    """
    rule_order = lit([rule.kind for rule in BASE_RULES + FORMAT_RULES])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["context_start"]
        text = concat_ws(":", kind, start, secret["end"])
        return struct(
            start.alias("start"),
            array_position(rule_order, kind).alias("rule"),
            text.alias("text"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_span))["text"], ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return encode_texts(
        _read_document_texts(spark, data_dir),
        load_default_vocabulary(spark),
        and_decode=True,
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    grouped = find_near_duplicates(
        _read_document_texts(spark, data_dir),
        SimilarityConfig(shingle_words=4, threshold=0.8),
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, counts of lines removed by cleaning, and whether it is kept."""
    return apply_quality_rules(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
