"""End-to-end reconciliation of exports into order lines and failed payments.

If activities have a ``drop_date``, it is preserved and they are joined only to exports from the same drop. Otherwise,
all exports are treated as one drop. Reused results are materialized, which also gives Spark accurate size statistics.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stallbook.functions.status import is_failed, is_refunded, is_shipping
from stallbook.operators import order_lines, payments
from stallbook.operators.activities import normalize
from stallbook.operators.joins import (
    PLACE,
    HotKeys,
    PartitionedRows,
    shuffle_by_partition_key,
    repartition_by_salted_key,
    hot_keys,
    is_hot_key,
    lookup,
    estimate_num_partitions,
)
from stallbook.operators.repeats import get_drop_key_columns
from stallbook.session import run_concurrently
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import ScratchFolder

# Join keys used to look up a payment's shipping cost and units.
_LOOKUP_KEYS = ("external_reference", "order_id", "pack_id")


@dataclass(frozen=True)
class MatchedOperations:
    """Deduplicated operations joined to their settlement, and the payments derived from them."""

    operations: DataFrame
    shares: DataFrame
    # Skewed keys: join keys shared by many payments, and checkouts with many shipments.
    hot_lookups: HotKeys
    hot_shares: HotKeys
    settings: Settings

    @classmethod
    def of(
        cls,
        activities: DataFrame,
        settlement: DataFrame,
        scratch: ScratchFolder,
        settings: Settings = DEFAULTS,
        new: DataFrame | None = None,
    ) -> Self:
        """Join rows from valid payment exports to rows from settlement exports.

        If given, `new` is the subset of `activities` to process. It must hold all or none of a checkout's rows per drop.
        """
        operations = scratch.materialize(
            _deduplicate_and_join_settlement(activities, settlement, settings, new),
            compression="zstd",
        )
        drop_keys = get_drop_key_columns(operations)
        shares, hot_lookups, hot_shares = run_concurrently(
            activities.sparkSession,
            lambda: scratch.materialize(payments.compute_shipment_shares(operations)),
            lambda: hot_keys(operations, *[[key, *drop_keys] for key in _LOOKUP_KEYS]),
            lambda: hot_keys(
                operations.where(is_shipping()), ["external_reference", *drop_keys]
            ),
        )
        return cls(operations, shares, hot_lookups, hot_shares, settings)

    def shipped(self) -> DataFrame:
        """Return non-refunded payments with their allocated shipping cost."""
        return self._with_shipping(self.operations.where(~is_refunded()))

    @cached_property
    def settled(self) -> DataFrame:
        """Non-refunded payments with their settled amounts."""
        return payments.compute_settled_amounts(self.shipped())

    def failed(self) -> DataFrame:
        """Return the failed payments for the cancelled table."""
        return payments.failed(self.settled, self.settings)

    def bookable(self, partitioned: PartitionedRows | None = None) -> DataFrame:
        """Return successful and refunded payments. If given, `partitioned` is shuffled and used as the input."""
        operations = (
            shuffle_by_partition_key(partitioned.rows, partitioned.tasks)
            if partitioned
            else self.operations
        )
        return order_lines.bookable(
            payments.compute_settled_amounts(
                self._with_shipping(operations, partitioned)
            ),
            self.settings,
        )

    def _with_shipping(
        self, df: DataFrame, partitioned: PartitionedRows | None = None
    ) -> DataFrame:
        return payments.allocate_shipping(
            df,
            self.shares,
            self.settings,
            self.hot_lookups,
            self.hot_shares,
            partitioned,
        )


@dataclass(frozen=True)
class Reconciliation:
    """Builds order lines from matched operations and reported units."""

    matched: MatchedOperations
    units: DataFrame

    @classmethod
    def of(
        cls,
        activities: DataFrame,
        settlement: DataFrame,
        sales_report: DataFrame,
        scratch: ScratchFolder,
        settings: Settings = DEFAULTS,
        new: DataFrame | None = None,
    ) -> Self:
        """Reconcile rows from valid payment exports, or only the `new` rows, with settlement and sales reports."""
        matched, units = run_concurrently(
            activities.sparkSession,
            lambda: MatchedOperations.of(
                activities, settlement, scratch, settings, new
            ),
            lambda: scratch.materialize(
                order_lines.get_reported_units(
                    sales_report, get_drop_key_columns(activities)
                )
            ),
        )
        return cls(matched, units)

    def with_units(self) -> DataFrame:
        """Return the bookable payments with their units and channel."""
        matched = self.matched
        return order_lines.with_units(
            matched.bookable(), self.units, matched.settings, matched.hot_lookups
        )

    def uncosted_lines(self) -> DataFrame:
        """Aggregate bookable payments into order lines, shuffling them once for all joins and the aggregation."""
        return order_lines.group_into_lines(self._at_their_lines(), self._hot_lines)

    def lines(self, costs: DataFrame, cost_date: Column | None = None) -> DataFrame:
        """Return the sales table rows. If `costs` has multiple snapshots, `cost_date` selects one per line."""
        snapshot_columns = {} if cost_date is None else {"snapshot_date": cost_date}
        settings = self.matched.settings
        hot_listings = order_lines.find_hot_listings(
            self.matched.operations.withColumns(snapshot_columns), settings
        )
        partitioned = self._places.with_columns(snapshot_columns)

        def add_costs(lines: DataFrame) -> DataFrame:
            return order_lines.add_product_cost(
                lines.withColumns(snapshot_columns),
                costs,
                settings,
                hot_listings,
                partitioned,
            )

        return order_lines.group_into_lines(
            self._at_their_lines(), self._hot_lines, add_costs
        )

    @cached_property
    def _hot_lines(self) -> HotKeys:
        # An order line can only be a hot key if its checkout is one.
        return self.matched.hot_lookups and hot_keys(
            self.matched.operations, order_lines.HOT_LINE_KEY
        )

    @cached_property
    def _places(self) -> PartitionedRows:
        operations = self.matched.operations
        bookable_operations = operations.where(
            is_refunded() | ~(is_failed(self.matched.settings) | is_shipping())
        )
        return PartitionedRows(
            order_lines.partition_by_line(bookable_operations, self._hot_lines),
            estimate_num_partitions(operations),
        )

    def _at_their_lines(self) -> DataFrame:
        matched, partitioned = self.matched, self._places
        bookable = matched.bookable(partitioned)
        return order_lines.with_units(
            bookable, self.units, matched.settings, matched.hot_lookups, partitioned
        )


def _deduplicate_and_join_settlement(
    activities: DataFrame,
    settlement: DataFrame,
    settings: Settings,
    new: DataFrame | None,
) -> DataFrame:
    """Deduplicate operations and join them to their settlement movements.

    Both inputs are shuffled once by operation ID, and filtering, deduplication and the join reuse that partitioning.
    Skewed operations with too many rows for one task are reshuffled for each of those steps.
    """
    operation_ids = activities.select("operation_id").union(
        settlement.select("source_id")
    )
    hot_operation_ids = hot_keys(operation_ids, "operation_id")
    num_partitions = estimate_num_partitions(activities, settlement)

    def is_skewed(key: str) -> Column:
        return is_hot_key(key, hot_operation_ids) if hot_operation_ids else lit(False)

    def repartition_unskewed(df: DataFrame, key: str = "operation_id") -> DataFrame:
        return repartition_by_salted_key(df.where(~is_skewed(key)), key, num_partitions)

    partitioned_activities = repartition_unskewed(activities)
    partitioned_settlement = repartition_unskewed(settlement, "source_id")
    if new is not None:
        checkout_columns = ["external_reference", *get_drop_key_columns(activities)]
        # There is one key per new row, which is too many to broadcast.
        new_keys = (
            repartition_unskewed(new)
            .select(PLACE, *checkout_columns)
            .distinct()
            .hint("merge")
        )
        # Use an inner join: Spark would push a semi join below the repartition and shuffle the exports twice.
        partitioned_activities = lookup(
            partitioned_activities, new_keys, checkout_columns, "inner"
        )
    operations = payments.join_settlement(
        normalize(partitioned_activities), partitioned_settlement, settings
    ).drop(PLACE)
    if not hot_operation_ids:
        return operations
    skewed_operations = normalize(
        (activities if new is None else new).where(is_skewed("operation_id"))
    )
    return operations.unionByName(
        payments.join_settlement(
            skewed_operations, settlement.where(is_skewed("source_id")), settings
        )
    )
