"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.llm import (
    near_duplicates,
    packing,
    quality,
    queries,
    secret_scan,
    toxicity,
)
from railboard.llm.vocabulary import get_tokenizer_path
from railboard.session import materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.fit_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = docs.withColumn("text", secret_scan.redacted("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with token IDs, sequence and training step."""
    return packing.pack_documents(docs, get_tokenizer_path(queries.BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
