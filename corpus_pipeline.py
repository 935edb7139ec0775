"""From raw documents to token ids: identify, deduplicate, decontaminate, mask and encode.

Each stage takes the SparkSession, the previous stage's output, and the source table directory.
All stages except the last preserve the input columns, and all accept an empty DataFrame.

    spark-submit corpus_pipeline.py SOURCE_FOLDER TARGET
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.frames import unique_column_name, workspace
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.language import fit_languages, identify_languages
from tillbook.llm.pieces import encode_pieces
from tillbook.llm.pii import mask_personal_data
from tillbook.llm.queries import held_out, read_table
from tillbook.session import build_session
from tillbook.sources.scratch import materialise

MIN_LANGUAGE_SCORE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` under a model fitted on ``lang``.

    Drops texts that are null, contain no letters or are mostly in an unknown script. If no
    document has a ``lang`` label to train on, all documents are dropped.
    """
    prefix = unique_column_name()
    scored_df = identify_languages(
        docs, fit_languages(docs.filter(~held_out())), prefix=prefix
    )
    filtered_df = scored_df.filter(col(f"{prefix}score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.drop(
        *(name for name in filtered_df.columns if name.startswith(prefix))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``round_trips`` and ``n_tokens``. A null text yields no token ids."""
    return encode_pieces(docs).withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", mask),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet."""
    *filter_stages, mask_stage, encode_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as scratch:
        for stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), "documents")
        docs = materialise(mask_stage(spark, docs, sf_dir), "documents")
    return encode_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="where to write the result as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source).write.parquet(
        arguments.target
    )
