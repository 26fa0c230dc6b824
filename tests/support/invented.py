"""Generators for a small synthetic seller dataset with learnable patterns and a drop folder of ingestion edge cases."""

import random
from datetime import date, timedelta

from stallbook.sources import feeds
from tests.support.example import EXAMPLE
from tests.support.files import csv_bytes, deliveries, export, workbook_bytes
from tests.support.tables import EXPORT_DAY, payment, shipment, write_tables

_FAILURE_RATES = {"card": 0.05, "ticket": 0.6, None: 0.3}


def write_synthetic_seller(output_dir):
    rng = random.Random(11)
    activities, settlement = _generate_payments(rng)
    return write_tables(
        output_dir,
        sales_history=_generate_sales_history(rng),
        activities=activities,
        settlement=settlement,
    )


def _generate_sales_history(rng):
    """Generate sales at a constant rate per SKU, with about half of the SKUs discontinued early.

    Includes duplicate rows, missing SKUs and zero quantities.
    """
    rows = []
    for sku in [None, "", " ñ", *map(str, range(220))]:
        daily_rate, active_days = 2 ** -rng.uniform(0, 5), rng.choice(
            [180, rng.randrange(5, 120)]
        )
        sale_dates = [
            date(2023, 1, 1) + timedelta(offset)
            for offset in range(active_days)
            if rng.random() < daily_rate
        ]
        rows += [
            {
                "sku": sku,
                "date_created": sale_date,
                "quantity": rng.choice([0, 1, 1, 1, 2.5]),
            }
            for sale_date in sale_dates
        ]
    return rows + rng.sample(rows, 100)


def _generate_payments(rng):
    """Generate activities and settlement rows with failure rates set by payment type and fee rates by listing.

    About a third of the fees appear only in the settlement rows.
    """
    activities = [
        shipment("shipped", "A", 10),
        payment("free", "A", transaction_amount=None),
    ]
    settlement = []
    for operation_id in map(str, range(2000)):
        payment_type = rng.choice(list(_FAILURE_RATES))
        listing_id = rng.choice([None, *range(1, 12)])
        amount = rng.randrange(1, 50) * 100
        fee = amount * (5 + (listing_id or 0)) // 100
        overrides = {
            "date_created": f"{EXPORT_DAY - timedelta(rng.randrange(90)):%d/%m/%Y} {rng.randrange(24)}:0:0",
            "status": (
                "rejected"
                if rng.random() < _FAILURE_RATES[payment_type]
                else "approved"
            ),
            "marketplace_fee": rng.choice([-fee] * 4 + [0, None]),
            "item_id": listing_id and f"MCO{listing_id}",
        }
        activities.append(
            payment(
                operation_id,
                operation_id,
                payment_type=payment_type,
                transaction_amount=amount,
                **overrides,
            )
        )
        settlement.append(
            {
                "source_id": operation_id,
                "transaction_type": "SETTLEMENT",
                "mkp_fee_amount": -fee,
            }
        )
    invalid_date_rows = [
        payment("undated", "A", date_created=None),
        payment("misdated", "A", date_created="31/6/2023 0:0:0"),
    ]
    return activities + invalid_date_rows + rng.sample(activities, 100), settlement[
        50:
    ] + [{"source_id": None}]


def write_messy_drop_folder(output_dir):
    filename_templates = {
        feeds.ACTIVITIES: "activities-collection-20230701093000-{}.csv",
        feeds.SETTLEMENT: "settlement-report-2023-07-1-{}.xlsx",
        feeds.SALES_REPORT: "Ventas_CO_1_de_julio_de_2023_{}.xlsx",
        feeds.LISTING_COSTS: "Product_Costs {}.xlsx",
        feeds.STOCK_FULL: "Stock_general_Full_1-07-2023_{}.xlsx",
        feeds.STOCK_HOME: "Inventario MELI (CASA) {}.xlsx",
    }
    files = [
        ("notes.txt", b"no export"),
        ("settlement-report-2023-02-30.xlsx", workbook_bytes([])),
    ]
    for feed, template in filename_templates.items():
        rows, banner = EXAMPLE[feed.name], [["Informe"]] * (feed.header_rows[-1] - 1)
        encode = csv_bytes if feed is feeds.ACTIVITIES else workbook_bytes
        reordered_rows = [
            ["N/A", *map(row.get, feed.schema.names[::-1])] for row in rows * 2
        ]
        files += [
            (template.format("sent twice"), export(feed, rows * 3)),
            (template.format("sent twice"), export(feed, rows)),
            (template.format("header only"), export(feed, [])),
            (
                template.format("100%+reordered"),
                encode([*banner, ["Extra", *feed.headers[::-1]], [], *reordered_rows]),
            ),
            (template.format("short"), encode([*banner, feed.headers[1:]])),
            (template.format("empty"), b""),
            ("Archive/" + template.format("old"), export(feed, rows)),
        ]
    return write_tables(output_dir, drop_files=deliveries(*files))
