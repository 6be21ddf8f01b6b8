"""Ingest inspection records uploaded from the field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.labels import is_true
from kerbstone.jobs.feeds import QUARANTINE, write_merged
from kerbstone.operators.cleaning import lacks_key
from kerbstone.schemas import INSPECTIONS, TEXT
from kerbstone.sources.csv_uploads import read_uploads, refused_uploads
from kerbstone.sources.data_folder import DataFolder, write_table
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import last_per_key
from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import intermediates, materialised

_RECORD_KEY = ["file_id", "record_number"]
_RECEIPT_COLUMNS = [
    *_RECORD_KEY,
    "inspection_id",
    "asset_id",
    "inspection_date",
    "condition_score",
]


def load_inspection_uploads(
    uploads: DataFrame, inspections: DataFrame, assets: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``inspections`` with the uploaded records upserted, and return a receipt per record.

    Valid records are deduplicated by id: the latest upload is ``loaded`` and the others are
    ``superseded``. ``is_latest`` flags a loaded record that now sets its asset's condition.
    Rejected files and invalid records are listed in the ``quarantine`` folder.
    """
    spark = uploads.sparkSession
    quarantine_dir = join_path(output_dir, QUARANTINE)
    write_table(refused_uploads(uploads, INSPECTIONS), quarantine_dir, "refused_files")
    with intermediates(spark):
        records = materialised(
            _validate_records(materialised(read_uploads(uploads, INSPECTIONS)), assets)
        )
        write_table(
            records.filter(F.col("reason").isNotNull()),
            quarantine_dir,
            "inspection_records",
        )

        valid_records = records.filter(F.col("reason").isNull())
        value_columns = INSPECTIONS.columns[1:]
        loaded_records = last_per_key(
            valid_records,
            [INSPECTIONS.key],
            ["uploaded_at", *_RECORD_KEY],
            value_columns,
        )
        loaded_records = materialised(loaded_records)
        write_merged(inspections, loaded_records, INSPECTIONS, output_dir)
        receipts = _build_receipts(
            records, loaded_records, DataFolder(spark, output_dir).inspections
        )
        return write_table(receipts, output_dir, "upload_receipts")


def _validate_records(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Trim the text columns and add a rejection ``reason``, which is null for valid records."""
    text_columns = [
        field.name for field in INSPECTIONS.schema if field.dataType == TEXT
    ]
    trimmed = records.withColumns({name: F.trim(name) for name in text_columns})
    known_assets = assets.select("asset_id", F.lit(True).alias("known"))
    rejection_reason = (
        F.when(lacks_key(INSPECTIONS), "missing_key")
        .when(F.col("known").isNull(), "unknown_asset")
        .when(F.col("inspection_date").isNull(), "bad_date")
    )
    joined = join_parent(trimmed, known_assets, "asset_id", row_id="file_id")
    return joined.select(*records.columns, rejection_reason.alias("reason"))


def _build_receipts(
    records: DataFrame, loaded_records: DataFrame, merged_inspections: DataFrame
) -> DataFrame:
    latest_dates = merged_inspections.groupBy("asset_id").agg(
        F.max("inspection_date").alias("last_day")
    )
    loaded_with_dates = join_parent(
        loaded_records, latest_dates, "asset_id", row_id="inspection_id"
    )
    load_status = F.when(F.col("last_day").isNull(), "superseded").otherwise("loaded")
    return records.join(
        loaded_with_dates.select(*_RECORD_KEY, "last_day"), _RECORD_KEY, "left"
    ).select(
        *_RECEIPT_COLUMNS,
        F.coalesce("reason", load_status).alias("outcome"),
        is_true(F.col("inspection_date") == F.col("last_day")).alias("is_latest"),
    )
