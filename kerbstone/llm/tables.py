"""The tables in a corpus directory, each stored as ``<name>.parquet``.

============== =====================================================================
``documents``  ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``     ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for some documents
``benchmark``  ``item_id``, ``text``: test items to exclude from training data
``embeddings`` ``vec_id``, ``embedding``
``pages``      ``page_id``, ``url``, ``html``
============== =====================================================================
"""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources.data_folder import table_path
from kerbstone.toolkit.files import escape_glob


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(corpus_dir, name)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
