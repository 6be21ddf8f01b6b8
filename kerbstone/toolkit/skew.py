"""Skew-resistant joins for tables where one join key holds a large share of the rows.

A network-wide asset, a standing work order or a blank foreign key can account for a third of a
table. When only totals are needed, operators aggregate before joining. When every row must be
preserved, they use the salted joins here: the rows of a hot key are spread across salt buckets, and
the matching rows on the other side are replicated to each bucket. Adaptive query execution cannot
do this for the right side of a left join, next to an aggregate, or in a chain of joins on one key.

The choice of hot keys affects only partitioning, never the result. Without hot keys, every join
here is a plain join.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.exact import ColumnOrName
from kerbstone.toolkit.files import estimate_input_bytes

HOT_KEY_ROWS_SETTING = "spark.kerbstone.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 250_000
_SLICES_AT_THRESHOLD = 8
_SLICES_PER_PARTITION = 16
_ALWAYS_SPLIT_KEYS = 20_000
_HITS_AT_THRESHOLD = 50
_TINY_TABLE_BYTES = 2**20
_SMALL_INPUT_BYTES_PER_ROW = 64
_REMEMBERED_SCANS = 64

_SCANS: WeakKeyDictionary[SparkSession, dict[tuple, dict[int, float]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for a table's most frequent keys.

    ``slices`` maps the hash of a hot key to its number of salt buckets. A row's bucket is derived
    deterministically from its ``row_id``, so a retried task sends it to the same partition. A key
    is hot if it has at least ``threshold`` rows.
    """

    on: Sequence[ColumnOrName]
    row_id: str
    threshold: int
    slices: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def key_hash(self) -> Column:
        return F.xxhash64(*self.on)

    @cached_property
    def is_hot(self) -> Column:
        return self.key_hash.isin(*self.slices)

    @cached_property
    def slice_count(self) -> Column:
        keys_by_count = defaultdict(list)
        for key, count in self.slices.items():
            keys_by_count[count].append(key)
        counts = [
            F.when(self.key_hash.isin(keys), count)
            for count, keys in keys_by_count.items()
        ]
        return F.coalesce(*counts, F.lit(1))

    @property
    def row_slice(self) -> Column:
        """The row's salt bucket, or 0 if its key is not hot."""
        if not self:
            return F.lit(0)
        return F.pmod(F.xxhash64(self.row_id), self.slice_count).cast("int")

    @property
    def every_slice(self) -> Column:
        """A salt column that replicates a row to every bucket of its key."""
        return (
            F.explode(F.sequence(F.lit(0), self.slice_count - 1)) if self else F.lit(0)
        )

    def sized(self, spark: SparkSession, row_counts: Mapping[int, float]) -> "HotKeys":
        """Return a copy with bucket counts for the key hashes that reach the threshold."""

        def get_bucket_count(n_rows: float) -> int:
            # Powers of two limit the number of distinct counts, and therefore the lookups per row.
            target = min(
                _SLICES_AT_THRESHOLD * n_rows / self.threshold,
                _max_useful_splits(spark),
            )
            return 2 ** round(math.log2(target))

        slices = {
            key: get_bucket_count(n)
            for key, n in row_counts.items()
            if n >= self.threshold
        }
        return replace(self, slices=slices)


def find_hot_keys(
    df: DataFrame, on: Sequence[ColumnOrName], row_id: str, partners: int = 1
) -> HotKeys:
    """Detect hot keys from one sampled scan of the key columns, cached per session.

    ``partners`` is the join fan-out per row; a higher value lowers the threshold. Small inputs with
    low fan-out are not scanned. A key that holds under a sixteenth of an average shuffle partition
    may stay unsalted, which bounds the number of hot keys by the number of partitions.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    limit = _get_hot_key_threshold(spark)
    unsalted = HotKeys(on, row_id, max(limit // partners, math.isqrt(limit) + 1))
    if (
        partners < unsalted.threshold
        and input_bytes < unsalted.threshold * _SMALL_INPUT_BYTES_PER_ROW
    ):
        return unsalted
    keys = df.select(unsalted.key_hash.alias("key"))
    files_hash = hash(frozenset(keys.inputFiles()))
    cache = _SCANS.get(spark, {})
    cache_key = (keys.semanticHash(), files_hash, input_bytes, unsalted.threshold)
    if cache_key not in cache:
        cache = dict(
            [*cache.items(), (cache_key, _frequent(keys, unsalted.threshold))][
                -_REMEMBERED_SCANS:
            ]
        )
        _SCANS[spark] = cache
    return unsalted.sized(spark, cache[cache_key])


def profile_key_skew(df: DataFrame, key: str, row_id: str) -> tuple[HotKeys, int]:
    """Return the hot keys and the maximum rows per key for one side of a many-to-many join.

    Pass that maximum as ``partners`` for the other side so that no key's cross product overloads
    a single task.
    """
    df = df.filter(F.col(key).isNotNull())
    top_key = df.groupBy(F.xxhash64(key)).count().orderBy(F.desc("count")).first()
    max_rows = top_key["count"] if top_key else 1
    limit = _get_hot_key_threshold(df.sparkSession)
    if max_rows * max_rows <= limit:
        return HotKeys([key], row_id, limit), max_rows
    return find_hot_keys(df, [key], row_id, partners=limit), max_rows


def drop_orphan_hot_keys(
    df: DataFrame, hot_keys: HotKeys, parents: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Remove hot keys with no matching parent from both the DataFrame and the salting plan.

    A blank foreign key is often hot. It matches nothing, so it does not justify salting the parents.
    """
    if not hot_keys:
        return df, hot_keys
    matched_keys = (
        parents.filter(hot_keys.is_hot)
        .select(hot_keys.key_hash)
        .distinct()
        .take(len(hot_keys.slices))
    )
    slices = {key: hot_keys.slices[key] for (key,) in matched_keys}
    return df.filter(~hot_keys.is_hot | hot_keys.key_hash.isin(list(slices))), replace(
        hot_keys, slices=slices
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` equi-join, salting the hot keys of either or both sides."""
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    salt_cols = []
    if left_hot:
        left, right = _add_salt_columns(left, right, left_hot, "_left_slice")
        salt_cols.append("_left_slice")
    if right_hot:
        right, left = _add_salt_columns(right, left, right_hot, "_right_slice")
        right = right.withColumn("_matched", F.lit(True))
        salt_cols.append("_right_slice")
    if left_hot and right_hot:
        # A large cross product can have tiny inputs, which Spark would otherwise join in one task.
        partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.repartition(partitions, *on, *salt_cols) for side in (left, right)
        )
    joined = left.join(right, [*on, *salt_cols], how)
    if right_hot:
        # A hot key always matches in some bucket, so drop replicas that landed in an empty one.
        joined = joined.filter(F.col("_matched") | ~right_hot.is_hot)
    return joined.drop("_matched", *salt_cols) if salt_cols else joined


def join_parent(
    df: DataFrame, parents: DataFrame, on: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join each row to its parent (many-to-one), salting hot foreign keys."""
    return salted_join(df, parents, [on], how, left_hot=find_hot_keys(df, [on], row_id))


def join_lookup(df: DataFrame, lookup_df: DataFrame, on: str, row_id: str) -> DataFrame:
    """Left-join a lookup table by broadcast if it is tiny, otherwise with :func:`join_parent`."""
    if estimate_input_bytes(lookup_df) < _TINY_TABLE_BYTES:
        return df.join(F.broadcast(lookup_df), on, "left")
    return join_parent(df, lookup_df, on, row_id)


def join_children(
    parents: DataFrame, children: DataFrame, on: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join each parent to its child rows (one-to-many), salting hot foreign keys."""
    children = children.filter(F.col(on).isNotNull())
    return salted_join(
        parents, children, [on], how, right_hot=find_hot_keys(children, [on], row_id)
    )


def _add_salt_columns(
    skewed_df: DataFrame, partners: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    return skewed_df.withColumn(salt_col, hot_keys.row_slice), partners.withColumn(
        salt_col, hot_keys.every_slice
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def _max_useful_splits(spark: SparkSession) -> int:
    """Return the number of splits beyond which partition balance no longer improves."""
    return _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _frequent(keys: DataFrame, threshold: int) -> dict[int, float]:
    fraction = min(1.0, _HITS_AT_THRESHOLD / threshold)
    sample_counts = (
        keys.sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(max(_max_useful_splits(keys.sparkSession), _ALWAYS_SPLIT_KEYS))
    )
    return {key: count / fraction for key, count in sample_counts}
