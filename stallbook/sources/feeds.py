"""Definitions of the six feeds delivered to the drop folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType

from stallbook import schemas
from stallbook.functions import dates
from stallbook.settings import DEFAULTS


@dataclass(frozen=True)
class Feed:
    """File name pattern, schema and header layout for one type of source file."""

    name: str
    prefix: str
    extension: str
    schema: StructType
    # Source header for each column, in schema order.
    headers: tuple[str, ...]
    optional_headers: tuple[str, ...] = ()
    # Candidate header rows. The first one containing headers[0] is used, falling back to the last candidate.
    header_rows: tuple[int, ...] = (1,)
    # Parses the export date from a file name. None for manually maintained sheets.
    date_in_name: Callable[[Column | str], Column] | None = None
    keeps_other_columns: bool = False

    @property
    def header_rule(self) -> tuple[tuple[int, ...], str]:
        """The candidate header rows and the text used to detect the header."""
        return self.header_rows, self.headers[0]

    @property
    def required_headers(self) -> list[str]:
        """The headers a file must contain to pass validation."""
        return [
            header for header in self.headers if header not in self.optional_headers
        ]


# File name prefixes and column headers, exactly as they appear in marketplace exports and the seller's sheets.

ACTIVITIES = Feed(
    "activities",
    "activities-collection",
    ".csv",
    schemas.ACTIVITY_EXPORT,
    (
        "Número de operación de Mercado Pago (operation_id)",
        "Fecha de compra (date_created)",
        "Identificador de producto (item_id)",
        "Descripción de la operación (reason)",
        "Código de referencia (external_reference)",
        "SKU Producto (seller_custom_field)",
        "Estado de la operación (status)",
        "Detalle del estado de la operación (status_detail)",
        "Tipo de operación (operation_type)",
        "Valor del producto (transaction_amount)",
        "Comisión por uso de plataforma de terceros (marketplace_fee)",
        "Costo de envío (shipping_cost)",
        "Descuento a tu contraparte (coupon_fee)",
        "Monto recibido (net_received_amount)",
        "Medio de pago (payment_type)",
        "Monto devuelto (amount_refunded)",
        "Número de venta en Mercado Libre (order_id)",
        "Estado del envío (shipment_status)",
    ),
    date_in_name=dates.compact_date,
)

_SETTLEMENT_HEADERS = tuple(name.upper() for name in schemas.SETTLEMENT_EXPORT.names)
SETTLEMENT = Feed(
    "settlement",
    "settlement-report",
    ".xlsx",
    schemas.SETTLEMENT_EXPORT,
    _SETTLEMENT_HEADERS,
    optional_headers=_SETTLEMENT_HEADERS,
    date_in_name=dates.iso_date,
    keeps_other_columns=True,
)

SALES_REPORT = Feed(
    "sales_report",
    "Ventas_CO",
    ".xlsx",
    schemas.SALES_REPORT_EXPORT,
    (
        "# de venta",
        "Fecha de venta",
        "Estado",
        "Unidades",
        "Ingresos por productos (COP)",
        "Ingresos por envío (COP)",
        "Cargo por venta e impuestos",
        "Costos de envío",
        "Anulaciones y reembolsos (COP)",
        "Total (COP)",
        "SKU",
        "# de publicación",
        "Canal de venta",
        "Título de la publicación",
        "Variante",
        "Precio unitario de venta de la publicación (COP)",
        "Tipo de publicación",
    ),
    header_rows=(3, 4),
    date_in_name=dates.spelled_date,
)

STOCK_FULL = Feed(
    "stock_full",
    "Stock_general_Full",
    ".xlsx",
    schemas.STOCK_FULL_SHEET_SCHEMA,
    ("Código ML", "ID de publicación", "Stock total almacenado"),
    optional_headers=("ID de publicación",),
    header_rows=(4,),
    date_in_name=dates.day_first_date,
)

STOCK_HOME = Feed(
    "stock_home",
    "Inventario MELI (CASA)",
    ".xlsx",
    schemas.STOCK_HOME_SHEET,
    (
        "CÓD ML / SKU",
        "# Publicacion",
        "Provider",
        "Title",
        "Referencia",
        "Detalle",
        "Estado",
        "Inventario CASA",
    ),
)

LISTING_COSTS = Feed(
    "listing_costs",
    DEFAULTS.cost_file_prefix,
    ".xlsx",
    schemas.COST_SHEET_SCHEMA,
    ("# Publicacion", "Total costo COP"),
)

SALES_FEEDS = (ACTIVITIES, SETTLEMENT, SALES_REPORT, LISTING_COSTS)
STOCK_FEEDS = (STOCK_FULL, STOCK_HOME)
ALL_FEEDS = SALES_FEEDS + STOCK_FEEDS
DATED_FEEDS = tuple(feed for feed in ALL_FEEDS if feed.date_in_name)
SHEET_FEEDS = (*STOCK_FEEDS, LISTING_COSTS)
