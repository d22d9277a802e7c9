"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the previous stage's output and the directory of the corpus tables.
All stages but the last preserve their input columns, including any extra ones. Every stage processes
the full text, accepts duplicate rows and nulls in any column, and returns an empty DataFrame for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from cellferry.llm.bpe import encode_texts
from cellferry.llm.decontamination import drop_contaminated
from cellferry.llm.language import train_language_model
from cellferry.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from cellferry.llm.queries import load_default_vocabulary, read_table
from cellferry.llm.secret_scan import find_secrets
from cellferry.sources.files import materialize, scratch_scope

# Keep a document if its top language is at least as likely as all the others combined.
MIN_LANGUAGE_SCORE = 0.5


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to ``text`` to avoid collisions with columns an operator adds."""
    return docs.select(struct("*").alias("row"), "text")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    Documents whose text is null or has no letters are also dropped. If no document is labelled, there is
    no training data and the input is returned unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return (
        model.identify(_nest_row_with_text(docs))
        .where(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), ngram=13, min_hit_percent=5
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    text = col("redacted_text")
    n_chars = when(size("secrets") > 0, length(text)).otherwise(col("row.n_chars"))
    redacted = col("row").withField("text", text).withField("n_chars", n_chars)
    return (
        find_secrets(_nest_row_with_text(docs))
        .select(redacted.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    ``round_trips`` indicates whether decoding the IDs reproduces the original text.
    """
    encoded = encode_texts(docs, load_default_vocabulary(spark), and_decode=True)
    round_trips = col("decoded_text") == coalesce("text", lit(""))
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded_text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


@scratch_scope()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read by the next, so
    losing an executor only recomputes work within one stage. Intermediate outputs are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (_, stage) in enumerate(STAGES, start=1):
        docs = materialize(
            stage(spark, docs, sf_dir), is_result=stage_number == len(STAGES)
        )
    return docs
