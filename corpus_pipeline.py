"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns. See the underlying operators for how nulls, duplicate rows and empty tables are handled;
rows with a null id are dropped during deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from homestand.llm.decontamination import remove_contamination
from homestand.llm.near_duplicates import drop_near_duplicates
from homestand.llm.piece_vocabulary import PieceVocabulary, default_model_path
from homestand.llm.quality import filter_by_quality
from homestand.llm.secret_scan import redact_secrets
from homestand.llm.staging import scratch, stored
from homestand.llm.subwords import sample_segmentations
from homestand.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on those labelled high quality as positive examples."""
    return filter_by_quality(
        docs, read_corpus_table(spark, sf_dir, "labels").where(col("quality") == 1)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return remove_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as two distinct sampled sequences of SentencePiece ids."""
    return sample_segmentations(docs, PieceVocabulary.load(default_model_path()))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(docs) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
