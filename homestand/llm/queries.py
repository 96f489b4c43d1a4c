"""Table-level queries for the corpus operators. Each takes a SparkSession and the input data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from homestand.llm import quality, toxicity
from homestand.llm.byte_repeats import remove_repeated_bytes
from homestand.llm.decontamination import find_contamination
from homestand.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from homestand.llm.piece_vocabulary import PieceVocabulary, default_model_path
from homestand.llm.secret_scan import PATTERNS, SecretRules, find_secrets
from homestand.llm.spans import total_span_length
from homestand.llm.subwords import sample_segmentations
from homestand.llm.tables import read_corpus_table
from homestand.llm.vector_duplicates import group_similar_vectors
from homestand.llm.word_repeats import remove_repeated_words


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using the positive labels from four of five folds as trusted examples."""
    held_out = _in_fold(0, of=5)
    trusted_positives = read_corpus_table(spark, data_dir, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    scored = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted_positives
    )
    return scored.select(*_prediction_columns(held_out, quality.THRESHOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms, training on the labels from two of three folds."""
    held_out = _in_fold(1, of=3)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        *_prediction_columns(held_out, toxicity.THRESHOLD), "hits"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every occurrence of any duplicated 200-byte substring."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 20-word sequences, keeping the first occurrence."""
    return remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of pattern matches, and all spans including entropy findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), SecretRules(whole_matches=True)
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two segmentations per document for subword regularization, and decode both as a round-trip check."""
    vocabulary = PieceVocabulary.load(default_model_path())
    return sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _prediction_columns(held_out: Column, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        held_out.alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
