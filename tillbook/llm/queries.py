"""Predefined queries, each applying one operator to the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillbook.llm.decontamination import flag_contamination
from tillbook.llm.jaccard import find_near_duplicate_groups
from tillbook.llm.language import fit_languages, identify_languages
from tillbook.llm.neighbours import build_graph, find_neighbours
from tillbook.llm.packing import read_packed, write_packed
from tillbook.llm.pieces import encode_pieces
from tillbook.llm.pii import PII_RECOGNISERS, find_personal_data
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.sources.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag the deterministic 25% holdout of documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled examples."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "evidence"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for kinds marked ``certain``."""
    certain_kinds = [kind.name for kind in PII_RECOGNISERS if kind.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans")["score"].alias("span_scores"),
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(read_table(spark, folder, "documents"))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trips")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count."""
    return count_tokens(read_table(spark, folder, "documents")).select(
        "doc_id", "n_tokens"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_neighbours(build_graph(embeddings), queries, NUM_NEIGHBOURS)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and the language of each of its spans."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group of exact and near duplicates."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "copied_items", "reparameterised_items"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into binary shards in a scratch folder and read them back."""
    output_folder = create_scratch_folder(spark, "shards")
    return read_packed(
        write_packed(read_table(spark, folder, "documents"), output_folder.path)
    )
