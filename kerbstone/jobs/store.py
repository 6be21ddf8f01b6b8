"""Persistent register and asset base tables, updated incrementally from the feeds.

Each step is an atomic update of a single table, and pending work can always be derived from the
table state. An interrupted run can therefore be recovered by rerunning it.
"""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.periods import month_number, month_start
from kerbstone.jobs.dashboard import (
    build_dashboard_reports,
    build_manifest,
    with_costed_orders,
    write_reports,
)
from kerbstone.jobs.feeds import QUARANTINE
from kerbstone.operators import merging
from kerbstone.operators.base import asset_base
from kerbstone.policy import DEFAULT_POLICY, Policy
from kerbstone.portfolio import Portfolio
from kerbstone.schemas import (
    ASSETS,
    COST_LINES,
    INSPECTIONS,
    LOCATIONS,
    REGISTERS,
    WORK_ORDERS,
    Register,
)
from kerbstone.session import run_in_parallel
from kerbstone.sources.stored_table import UpsertTable
from kerbstone.toolkit.files import join_path
from kerbstone.toolkit.frames import union_all
from kerbstone.toolkit.skew import join_parent
from kerbstone.toolkit.workspace import intermediates, materialised


class StoredRegister:
    """A persisted register, with a quarantine table for feed records that have no key.

    Each row stores the version of its source record, and an older record never overwrites a newer
    one. Applying batches is therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, store_dir: str, register: Register):
        self.spark, self.register = spark, register
        self.table = UpsertTable(
            spark, join_path(store_dir, register.name), register.key
        )
        self.quarantine = UpsertTable(
            spark, join_path(store_dir, QUARANTINE, register.feed_name), "record_id"
        )

    def seed(self, initial_rows: DataFrame) -> None:
        """Write the register's initial rows, unless the table already exists."""
        if not self.table.version:
            self.table.replace(merging.with_null_version(initial_rows, self.register))

    def read(self) -> DataFrame:
        """Read the register with the columns of its declared schema."""
        return self.table.read().select(self.register.columns)

    def read_with_source(self) -> DataFrame:
        """Read the register with ``source_record_id``, null for rows never upserted by a feed."""
        source_record_id = F.col("record_id").alias("source_record_id")
        return self.table.read().select(*self.register.columns, source_record_id)

    def apply(self, batch: DataFrame) -> None:
        """Upsert one batch of raw feed records."""
        with intermediates(self.spark):
            latest_records = materialised(
                merging.get_latest_records(batch, self.register), compact=True
            )
            stored_rows = self.table.matching(latest_records)
            updates = {
                self.table: merging.filter_newer_than_stored(
                    latest_records, stored_rows, self.register
                ),
                self.quarantine: merging.get_rejected_records(batch, self.register),
            }
            run_in_parallel(
                self.spark, lambda table: table.upsert(updates[table]), updates
            )

    def apply_monthly(self, feed: DataFrame) -> None:
        """Apply a feed as one batch per calendar month of ``exported_at``."""
        exported_at = F.col("exported_at")
        for (month,) in sorted(
            feed.select(month_number(exported_at)).distinct().collect()
        ):
            start = month_start(F.lit(month))
            end = month_start(F.lit(month + 1))
            self.apply(feed.filter((exported_at >= start) & (exported_at < end)))


class PortfolioStore:
    """The five stored registers, and the asset base built from them."""

    def __init__(self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.policy = spark, policy
        self.registers = {
            register: StoredRegister(spark, path, register) for register in REGISTERS
        }
        self.base = UpsertTable(
            spark, join_path(path, "asset_base"), "asset_id", unique=False
        )

    @property
    def portfolio(self) -> Portfolio:
        return Portfolio.load(lambda register: self.registers[register].read())

    @property
    def is_seeded(self) -> bool:
        return self.base.version > 0

    def seed(self, portfolio: Portfolio) -> None:
        """Write the initial registers and asset base. Existing tables are left unchanged."""
        targets = self.registers.values()
        run_in_parallel(
            self.spark, lambda target: target.seed(portfolio[target.register]), targets
        )
        if not self.is_seeded:
            self.update_base()

    def apply(self, feeds: Mapping[Register, DataFrame]) -> None:
        """Upsert the raw records of some or all feeds, then update the asset base."""
        self._merge(feeds)
        self.update_base()

    def refresh(
        self, feeds: Mapping[Register, DataFrame], report_dir: str
    ) -> DataFrame:
        """Merge the feeds, update the asset base, republish the reports and return the manifest."""
        self._merge(feeds)
        with intermediates(self.spark):
            costed_portfolio = with_costed_orders(self.portfolio)
            self.update_base(costed_portfolio)
            base = self.base.read()
            written_reports = write_reports(
                build_dashboard_reports(costed_portfolio, base, base, self.policy),
                report_dir,
            )
        return build_manifest(written_reports)

    def update_base(self, costed_portfolio: Portfolio | None = None) -> None:
        """Recompute the asset base rows for assets that have changed since the last update.

        The base is tagged with a hash of the policy and the register versions it was built from.
        It is fully rebuilt when the policy changes (e.g. a new reporting date), or when a register
        has changed so much that an incremental update would cost more than it saves.
        ``costed_portfolio`` is optionally :func:`with_costed_orders` of the stored portfolio.
        """
        tables = {register: stored.table for register, stored in self.registers.items()}
        policy_hash = sha256(repr(self.policy).encode()).hexdigest()[:12]
        tag = "_".join(
            [policy_hash, *(str(table.version) for table in tables.values())]
        )
        if tag == self.base.tag:
            return
        previous_policy_hash, *version_parts = (self.base.tag or "").split("_")
        previous_versions = dict(zip(tables, map(int, version_parts), strict=False))
        any_rewritten = any(
            tables[register].was_rewritten_since(previous_versions[register])
            for register in previous_versions
        )
        if previous_policy_hash != policy_hash or any_rewritten:
            full_base = asset_base(costed_portfolio or self.portfolio, self.policy)
            return self.base.replace(full_base, tag, bucketed=False)
        with intermediates(self.spark):
            changed_asset_ids = union_all(
                self._assets_touched(register, previous_versions[register])
                for register in tables
                if tables[register].version > previous_versions[register]
            )
            self.base.upsert(
                asset_base(
                    _filter_portfolio_by_assets(self.portfolio, changed_asset_ids),
                    self.policy,
                ),
                tag,
            )

    def _merge(self, feeds: Mapping[Register, DataFrame]) -> None:
        targets = [self.registers[register] for register in feeds]
        run_in_parallel(
            self.spark, lambda target: target.apply(feeds[target.register]), targets
        )

    def _assets_touched(self, register: Register, since_version: int) -> DataFrame:
        """Return the asset ids of rows upserted since a version, and of the rows they replaced."""
        table = self.registers[register].table
        new_rows = table.upserted_since(since_version)
        changed_rows = new_rows.unionByName(table.matching(new_rows, since_version))
        if register is not COST_LINES:
            return changed_rows.select("asset_id")
        # A cost line also counts towards the reactive cost of its work order's asset.
        linked_order_ids = changed_rows.select(
            F.col("linked_work_order_id").alias("work_order_id")
        ).distinct()
        linked_orders = (
            self.registers[WORK_ORDERS]
            .read()
            .join(materialised(linked_order_ids), "work_order_id")
        )
        return changed_rows.select("asset_id").union(linked_orders.select("asset_id"))


def _filter_portfolio_by_assets(
    portfolio: Portfolio, asset_ids: DataFrame
) -> Portfolio:
    """Filter a portfolio to the rows needed to build the asset base for the given assets.

    The ids are materialised first, so Spark knows whether they are small enough to broadcast.
    """
    selected_assets = materialised(
        asset_ids.distinct().withColumn("owned", F.lit(True))
    )

    def join_selected_assets(register: Register, how: str = "inner") -> DataFrame:
        return join_parent(
            portfolio[register], selected_assets, "asset_id", register.key, how
        )

    work_orders = materialised(join_selected_assets(WORK_ORDERS))
    linked_order_ids = work_orders.select(
        F.col("work_order_id").alias("linked_work_order_id"),
        F.lit(True).alias("linked"),
    )
    cost_lines = join_parent(
        join_selected_assets(COST_LINES, "left"),
        linked_order_ids,
        "linked_work_order_id",
        "cost_id",
    )
    return Portfolio(
        assets=join_selected_assets(ASSETS).drop("owned"),
        locations=join_selected_assets(LOCATIONS).drop("owned"),
        inspections=join_selected_assets(INSPECTIONS).drop("owned"),
        work_orders=work_orders.drop("owned"),
        cost_lines=cost_lines.filter(F.col("owned") | F.col("linked")).drop(
            "owned", "linked"
        ),
    )
