"""Small random tables with low-cardinality columns, so that ties, nulls and duplicates are frequent."""

import random
from datetime import date, timedelta

from stallbook.schemas import DATE, MONEY, DOUBLE, BIGINT
from stallbook.sources.inputs import INPUT_SCHEMAS
from tests.support.tables import NON_NULL_DEFAULTS, write_tables

_ROW_COUNTS = {
    "activities": 500,
    "settlement": 200,
    "sales_report": 200,
    "stock_home": 40,
    "stock_full": 60,
    "listing_costs": 30,
    "sales_history": 300,
    "ledger_history": 100,
    "cancelled_history": 200,
}
_DAYS = [
    date(2023, 1, 1) + timedelta(days)
    for days in (0, 59, 120, 121, 141, 150, 151, 152, 171, 181, 182, 212)
]
_TIMES = ["0:0:0", "00:30:00", "1:0:1", "23:45:00"]
_OPERATION_IDS = ["", *map(str, range(150))]
_ORDER_IDS = [f"V{number}" for number in range(40)]
_SKUS = ["", "007", "7", "A", "a", " A", "B", "C", "ñ", "～", "🛒"]
_LISTING_IDS = ["", "1", "2", "3", "4"]
_TEXT_VALUES_BY_COLUMN = {
    "operation_id": _OPERATION_IDS,
    "source_id": [*_OPERATION_IDS[:100], "unknown", "unheard of"],
    "order_id": _ORDER_IDS,
    "pack_id": _ORDER_IDS[25:],
    "sale_no": _ORDER_IDS[10:],
    "external_reference": ["", *_ORDER_IDS],
    "sku": _SKUS,
    "ml_code": _SKUS,
    "listing_id": _LISTING_IDS,
    "item_id": [*_LISTING_IDS, "MCO1", "MCO2O", "mco3", "MCO"],
    "status": ["approved"] * 4
    + ["refunded", "cancelled", "rejected", "pending", "Approved"],
    "operation_type": ["regular_payment"] * 6 + ["shipping"],
    "payment_type": ["card", "cash", "", "unknown"],
    "transaction_type": ["SETTLEMENT"] * 3
    + ["REFUND", "CHARGEBACK", "PAYOUT", "OTHER"],
    "sale_status": ["Entregado", "Entregado", "Paquete"],
    "sale_date": [
        "1 de junio de 2023 1:00 hs.",
        "31 de junio de 2023",
        "01 de julio de 2023",
        "2 de mayo de 2023",
        "",
    ],
    "date_created": [f"{day:%d/%m/%Y} {time}" for day in _DAYS[4:] for time in _TIMES],
    "time_created": ["09:00:00", "18:00:00"],
}


def write_random_tables(output_dir, seed):
    rng = random.Random(seed)

    def generate_value(table, field):
        if field.name not in NON_NULL_DEFAULTS[table] and rng.random() < 0.08:
            return None
        if field.dataType == DATE:
            return rng.choice(
                _DAYS
                if field.name in ("date_created", "settlement_date")
                else _DAYS[-4:]
            )
        if field.dataType == MONEY:
            zeros = [0] * (12 if "refund" in field.name else 2)
            return rng.choice([*zeros, 100, 100, -10, "0.0001", "-33.3333", 250])
        if field.dataType in (BIGINT, DOUBLE):
            return rng.choice(
                [-1, 0, 0, 1, 2, 3, 30, 2.5 if field.dataType == DOUBLE else 2]
            )
        candidates = _TEXT_VALUES_BY_COLUMN.get(field.name, ["x", "y"])
        if table == "sales_history" and field.name in ("operation_id", "payment_type"):
            return ",".join(rng.choices(candidates, k=rng.choice([1, 1, 2, 30])))
        return rng.choice(
            candidates[:8]
            if (table, field.name) == ("sales_history", "external_reference")
            else candidates
        )

    def generate_row(table):
        return {
            field.name: generate_value(table, field)
            for field in INPUT_SCHEMAS[table]
            if field.name != "row_no"
        }

    return write_tables(
        output_dir,
        **{
            table: [generate_row(table) for _ in range(count)]
            for table, count in _ROW_COUNTS.items()
        },
    )
