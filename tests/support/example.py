"""Synthetic sales data and expected results, small enough to reconcile by hand."""

from tests.support.tables import payment

_COLUMNS = (
    "order_id",
    "sku",
    "date_created",
    "status",
    "operation_type",
    "transaction_amount",
    "marketplace_fee",
    "shipping_cost",
    "coupon_fee",
    "net_received_amount",
    "payment_type",
    "amount_refunded",
)
_OPERATIONS = [
    (
        "1",
        "R1",
        "V1",
        "A",
        "10/06/2023 18:00:00",
        "approved",
        "regular_payment",
        600,
        -60,
        0,
        0,
        540,
        "card",
        0,
    ),
    (
        "2",
        "R1",
        "V1",
        "A",
        "11/06/2023 09:00:00",
        "approved",
        "regular_payment",
        400,
        0,
        0,
        -10,
        390,
        "wallet",
        0,
    ),
    (
        "3",
        "R1",
        "V1",
        "A",
        "10/06/2023 17:00:00",
        "rejected",
        "regular_payment",
        400,
        0,
        0,
        0,
        0,
        "card",
        0,
    ),
    (
        "4",
        "R1",
        "V1",
        "A",
        "10/06/2023 18:00:00",
        "approved",
        "shipping",
        90,
        0,
        -90,
        0,
        0,
        "card",
        0,
    ),
    (
        "5",
        "R2",
        "V2",
        "B",
        "20/05/2023 12:00:00",
        "approved",
        "regular_payment",
        200,
        -20,
        -15,
        0,
        165,
        "card",
        0,
    ),
    (
        "6",
        "R3",
        "V3",
        "A",
        "12/05/2023 08:00:00",
        "refunded",
        "regular_payment",
        500,
        -50,
        0,
        0,
        450,
        "card",
        500,
    ),
    (
        "7",
        "R4",
        "V4",
        "B",
        "01/06/2023 10:00:00",
        "approved",
        "regular_payment",
        600,
        -60,
        0,
        0,
        540,
        "card",
        0,
    ),
    (
        "8",
        "R5",
        "V5",
        "A",
        "11/05/2023 08:00:00",
        "approved",
        "regular_payment",
        500,
        -50,
        0,
        0,
        450,
        "card",
        100,
    ),
]
_ITEMS = {"A": "MCO100", "B": "MCO200"}

EXAMPLE = {
    "activities": [
        payment(
            operation_id,
            checkout,
            item_id=_ITEMS[values[1]],
            **dict(zip(_COLUMNS, values))
        )
        for operation_id, checkout, *values in _OPERATIONS
    ],
    "settlement": [
        {
            "source_id": "1",
            "transaction_amount": 650,
            "taxes_amount": -6,
            "mkp_fee_amount": -61,
        },
        {
            "source_id": "2",
            "transaction_amount": 400,
            "taxes_amount": -4,
            "mkp_fee_amount": -40,
        },
        {
            "source_id": "7",
            "transaction_amount": 600,
            "taxes_amount": -6,
            "mkp_fee_amount": -60,
            "pack_id": "K4",
        },
    ],
    "sales_report": [
        {"sale_no": "V1", "units": 2, "channel": "Mercado Libre"},
        {"sale_no": "V2", "units": 1, "channel": "Tienda propia"},
        {"sale_no": "V3", "units": 1, "channel": "Mercado Libre"},
        {"sale_no": "K4", "units": 3, "channel": "Tienda propia"},
        {"sale_no": "V5", "units": 1, "channel": "Mercado Libre"},
    ],
    "listing_costs": [
        {"listing_id": "100", "unit_cost": 150},
        {"listing_id": "200", "unit_cost": 70},
    ],
    "stock_home": [
        {"sku": sku, "home_units": units}
        for sku, units in {"A": 1, "B": 1, "C": 0, "D": 5}.items()
    ],
    "stock_full": [
        {"ml_code": "A", "full_units": 3},
        {"ml_code": "Z", "full_units": 9},
    ],
}

ORDER_LINE_COLUMNS = (
    "order_id",
    "operation_id",
    "transaction_amount",
    "sale_amount",
    "marketplace_fee",
    "shipping_cost_by_seller",
    "shipping_cost_by_customer",
    "coupon_fee",
    "taxes_amount",
    "net_received_amount",
    "amount_refunded",
    "quantity",
    "product_cost",
)
EXPECTED_ORDER_LINES = [
    ("V1", "1,2", 1050, 1000, 100, 60, 50, 10, 10, 820, 0, 2, 300),
    ("V2", "5", 200, 200, 20, 15, 0, 0, 0, 165, 0, 1, None),
    ("V3", "6", 500, 0, 0, 0, 0, 0, 0, 0, 500, 1, None),
    ("V4", "7", 600, 600, 60, 0, 0, 0, 6, 534, 0, 3, 210),
    ("V5", "8", 100, 0, 0, 0, 0, 0, 0, 0, 100, 1, None),
]

REPLENISHMENT_COLUMNS = (
    "sku",
    "total_units",
    "units_sold",
    "days_of_inv",
    "suggested_order",
    "inventory_time_group",
)
EXPECTED_REPLENISHMENT = [
    ("A", 4, 3, 40, 4, "1 - 2 meses"),
    ("B", 1, 4, 7.5, 8, "7 - 15 días"),
    ("C", 0, 0, 0, 0, "agotado"),
    ("D", 5, 0, 365, 0, "> 6 meses"),
]


def collect_tuples(df, *columns):
    """Collect the given DataFrame columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
