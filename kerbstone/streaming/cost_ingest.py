"""Streaming ingestion and cleaning of cost records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.cleaning import clean, lacks_key
from kerbstone.schemas import COST_LINES
from kerbstone.sources.stored_table import AppendTable
from kerbstone.streaming.job import StreamJob
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import semi_join_on_key, union_all

_ACCEPTED = "accepted"


class CostIngest(StreamJob):
    """Deduplicates the cost feed and appends each record to ``accepted`` or ``quarantine``.

    Quarantined records retain their ``raw`` text, with the rejection reason in ``outcome``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = AppendTable(spark, join_path(folder, "accepted"))
        self.quarantine = AppendTable(spark, join_path(folder, "quarantine"))

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        outcome = (
            F.when(lacks_key(COST_LINES), "missing_key")
            .when(F.col("cost_date").isNull(), "bad_date")
            .when(F.col("amount_aud").isNull(), "bad_amount")
            .otherwise(_ACCEPTED)
        )
        is_accepted = F.col("outcome") == _ACCEPTED
        with_raw = batch_df.withColumn("raw", F.struct(*COST_LINES.columns))
        records = clean(with_raw, COST_LINES).withColumn("outcome", outcome)
        _append_deduplicated(
            self.accepted, records.filter(is_accepted).drop("raw"), tag
        )
        _append_deduplicated(self.quarantine, records.filter(~is_accepted), tag)

    def result(self) -> DataFrame:
        columns = ["record_id", *COST_LINES.columns, "outcome"]
        return union_all(
            table.read().select(columns) for table in (self.accepted, self.quarantine)
        )


def _append_deduplicated(table: AppendTable, records: DataFrame, tag: str) -> None:
    """Append distinct records not yet stored, skipping stored files outside their id range."""
    new_df = records.distinct()
    if table.version:
        min_id, max_id = records.agg(F.min("record_id"), F.max("record_id")).first()
        stored_df = table.read().filter(F.col("record_id").between(min_id, max_id))
        new_df = new_df.join(
            semi_join_on_key(stored_df, records, "record_id"), "record_id", "anti"
        )
    table.append(new_df, tag)
