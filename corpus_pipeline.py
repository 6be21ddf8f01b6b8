"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.decontamination import drop_contaminated
from kerbstone.llm.jaccard_join import drop_near_duplicates
from kerbstone.llm.line_dedup import drop_repeated_lines
from kerbstone.llm.queries import load_default_tokenizer
from kerbstone.llm.tables import read_table
from kerbstone.llm.toxicity import fit_toxicity_filter
from kerbstone.toolkit.workspace import materialised


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return fit_toxicity_filter(*training_dfs).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (0.8 Jaccard threshold on word 5-grams)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids``, terminated by the EOS token.

    Adds ``n_tokens`` (the token count) and ``lossless`` (whether decoding restores the exact text).
    """
    ids = F.col("ids").ids
    decoded = F.col("ids").decoded
    columns = {
        "ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "lossless": decoded == F.coalesce("text", F.lit("")),
    }
    encoded = docs.withColumn(
        "ids", load_default_tokenizer(spark).round_trip("text", end=True)
    )
    return encoded.withColumns(columns).drop("text")


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir))
    return docs
