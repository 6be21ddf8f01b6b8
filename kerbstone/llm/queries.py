"""Predefined corpus queries. Each takes a session and a corpus directory, and scans full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    quality,
    sharding,
    toxicity,
    vector_search,
    warc_captures,
    warc_reader,
    warc_writer,
)
from kerbstone.llm.pieces import Tokenizer
from kerbstone.llm.tables import read_table
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.workspace import create_temp_folder, materialised

PIECE_MODEL = "piece_bpe_32k.model"
GOOD_FROM_SCORE = 0.3
SHARDS = 8


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 32,000-piece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark, join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    contamination = decontamination.find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document any three-line span that occurs earlier in the corpus."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, corpus_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and id digest (EOS included), and decoded text digest."""
    round_trip = load_default_tokenizer(spark, tokenizer_dir).round_trip(
        "text", end=True
    )
    ids = F.col("coded.ids")
    return (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's probability of high quality. One fifth is ``held_out`` for testing."""
    held_out = _fold(5) == 0
    trusted = read_table(spark, corpus_dir, "labels").filter(F.col("quality") == 1)
    rating = quality.rate_quality(
        read_table(spark, corpus_dir, "documents"), trusted, held_out
    )
    return rating.scores.select(
        "doc_id", held_out.alias("held_out"), "score", _predict_label(GOOD_FROM_SCORE)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. One third is ``held_out`` for testing.

    ``predicted`` uses a global threshold, while ``rejected`` uses the per-language ``threshold``.
    """
    held_out = _fold(3) == 1
    docs = read_table(spark, corpus_dir, "documents")
    train_labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    scored = toxicity.fit_toxicity_filter(docs, train_labels).assess(docs)
    predicted = _predict_label(toxicity.DEFAULT_THRESHOLD)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating exact duplicates."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = materialised(
        read_table(spark, corpus_dir, "documents").select(
            "doc_id",
            (F.length(content).cast("long") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.unhex(F.md5(content)).alias("digest"),
        )
    )
    assignment = sharding.assign_shards(
        docs, sharding.build_group_links(docs, "digest"), SHARDS, "rows"
    )
    return docs.join(assignment, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    return jaccard_join.find_near_duplicate_groups(docs, ngram_words=4, percent=85)


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product, quantising to 1/256."""

    def quantise(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value.cast("double")))

    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return vector_search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def license_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of each match."""
    scanned = licenses.scan_licenses(read_table(spark, corpus_dir, "documents"))
    return scanned.select("doc_id", "licenses", "matches")


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read them back to report how each payload is stored."""
    output_dir = archive_dir or create_temp_folder(spark, "archives")
    warc_writer.write_archives(read_table(spark, corpus_dir, "pages"), output_dir)
    records = warc_reader.read_records(spark, output_dir, bodies=False)

    payload_cols = ["payload_bytes", "payload_sha1"]
    pages = materialised(
        warc_captures.assemble_captures(records).select(
            "capture_id",
            warc_captures.metadata_field("page-id").cast("long").alias("page_id"),
            *[
                f"response.{name}"
                for name in ("record_type", "refers_to", *payload_cols)
            ],
        )
    )
    return warc_captures.resolve_revisits(pages, ["page_id", *payload_cols]).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_sha1", "payload_sha1").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
