"""End-to-end tests for the corpus pipeline. All documents and credentials are synthetic."""

import os
import random

from pyspark.sql.functions import col, lit

import corpus_pipeline
from homestand.llm.piece_vocabulary import PieceVocabulary, default_model_path
from homestand.llm.staging import bounded_sample, scratch
from homestand.llm.subwords import decode_pieces
from homestand.workspace import ensure_shared_folder
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_prose, with_clashing_columns


def write_tables(spark, data_dir: str, docs_df, item_text: str) -> None:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.range(0, 200, 2).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, item_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_tokenised_output_reflects_all_cleaning_stages(spark, folder):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 30) for _ in range(200)]
    item_text = generate_prose(rng, 2)
    clean_texts[4] += " Use token: lowercaseonlyvalue here."
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1] + " Added.",
        f"{generate_prose(rng, 30)} {item_text}",
    ]
    texts += [generate_prose(rng, 30).upper().replace(" ", "!!! ") for _ in range(40)]
    docs_df = documents(
        spark,
        [*texts, clean_texts[9], generate_prose(rng, 30)],
        [*range(len(texts)), 9, None],
    )
    write_tables(spark, folder, with_clashing_columns(docs_df), item_text)

    vocabulary = PieceVocabulary.load(default_model_path())
    decoded_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", decode_pieces(col("piece_ids"), vocabulary)
    )
    clean_texts[4] = clean_texts[4].replace("lowercaseonlyvalue", "[SECRET]")
    assert_rows_equal(decoded_df, list(enumerate(clean_texts)) * 2)


def test_empty_corpus_preserves_schema_through_cleaning_stages(spark, small_dir):
    empty_df = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, clean in cleaning_stages:
        cleaned_df = clean(spark, empty_df, small_dir)
        assert cleaned_df.dtypes == empty_df.dtypes and cleaned_df.count() == 0
    assert encode(spark, empty_df, small_dir).count() == 0


def test_scratch_tables_are_cleaned_up_and_sampling_is_independent_of_partitioning(
    spark,
):
    initial_files = os.listdir(ensure_shared_folder(spark))
    df = spark.range(5000)
    with scratch(df) as stage:
        sample_df = stage(bounded_sample(df.repartition(7), "id", 40))
        assert sample_df.count() == 40
        assert_rows_equal(sample_df, bounded_sample(df, "id", 40))
    assert os.listdir(ensure_shared_folder(spark)) == initial_files
