"""An interrupted load must not have wasted work by reconciling the entire backlog up front."""

from datetime import date
from unittest import mock

import pytest

from stallbook.operators.calendar import collect_distinct_dates
from stallbook.operators.reconciliation import Reconciliation
from stallbook.plans.incremental import LoadInterrupted, load_pending_drops
from stallbook.sources.books import Warehouse
from stallbook.sources.inputs import InputTables
from tests.support.tables import payment, write_tables


def test_later_drops_are_not_reconciled_before_first_commit(spark, tmp_path, output):
    drop_dates = [date(2023, 7, day) for day in range(1, 8)]
    input_dir = write_tables(
        tmp_path / "inputs",
        activities=[payment(str(day), str(day), drop_date=day) for day in drop_dates],
        settlement=[{"drop_date": day} for day in drop_dates],
        sales_report=[{"drop_date": day} for day in drop_dates],
        listing_costs=[{"listing_id": "100", "unit_cost": 5}],
    )

    with mock.patch.object(
        Reconciliation, "of", side_effect=LoadInterrupted
    ) as reconcile_mock, pytest.raises(LoadInterrupted):
        load_pending_drops(
            Warehouse(spark, output), InputTables(spark, input_dir), post_each_drop=True
        )

    assert (
        collect_distinct_dates(reconcile_mock.call_args.args[1], "drop_date")
        == drop_dates[:2]
    )
