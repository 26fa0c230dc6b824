"""SQL fragments shared by the DuckDB reference queries."""

FAILED = "coalesce(status IN ('cancelled', 'rejected', 'pending'), false)"
NOT_SHIPPING = "operation_type IS DISTINCT FROM 'shipping'"

CREATED_TIMESTAMP = r"""(
    CASE WHEN regexp_full_match(date_created, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(date_created, '%d/%m/%Y %H:%M:%S') END
)"""

SPANISH_MONTHS = "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre"


def parse_spanish_date(text: str, pattern: str) -> str:
    """Return SQL that parses a date from the first match of `pattern`, whose groups are day, month name and year."""
    day, month, year = (
        f"regexp_extract({text}, '{pattern}', {group})" for group in (1, 2, 3)
    )
    month_no = f"list_position(string_split('{SPANISH_MONTHS}', '|'), {month})"
    return (
        f"try_strptime({year} || '-' || {month_no} || '-' || {day}, '%Y-%m-%d')::DATE"
    )


REPORTED_SALE_DATE = parse_spanish_date(
    "sale_date", rf"^(\d\d?) de ({SPANISH_MONTHS}) de (\d\d\d\d)"
)

_NEWEST_FIRST = "ORDER BY file_date DESC, source_file DESC, row_no DESC"
CURRENT_OPERATIONS = f"(FROM activities QUALIFY row_number() OVER (PARTITION BY operation_id {_NEWEST_FIRST}) = 1)"
CURRENT_SALES = f"(FROM sales_report QUALIFY row_number() OVER (PARTITION BY sale_no {_NEWEST_FIRST}) = 1)"
MOVEMENTS = (
    "(SELECT DISTINCT * EXCLUDE (source_file, file_date, drop_date) FROM settlement)"
)


def select_latest_snapshot(table: str) -> str:
    """Return a subquery that selects the latest snapshot of `table`."""
    latest_date = f"(SELECT max(snapshot_date) FROM {table})"
    return f"(SELECT * EXCLUDE (snapshot_date) FROM {table} WHERE snapshot_date = {latest_date})"


STOCK_UNITS = f"""(
    SELECT sku, coalesce(sum(units), 0)::BIGINT AS stock_units
    FROM (SELECT sku, home_units AS units FROM {select_latest_snapshot("stock_home")}
          UNION ALL SELECT ml_code, full_units FROM {select_latest_snapshot("stock_full")})
    WHERE sku IS NOT NULL GROUP BY sku
)"""
CURRENT_COSTS = f"(SELECT listing_id, max(unit_cost) AS unit_cost FROM {select_latest_snapshot('listing_costs')} GROUP BY listing_id)"


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums a monetary amount over rows matching `condition`, defaulting to 0 instead of null."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,4)"


def divide_money(amount: str, divisor: str) -> str:
    """Return SQL that divides a monetary amount by a count, rounding half away from zero to four decimal places.

    Uses integer arithmetic because DuckDB's regular division is floating-point.
    """
    scaled_quotient = (
        f"((abs({amount}) * 20000)::HUGEINT + {divisor}) // (2 * {divisor})"
    )
    return f"(sign({amount}) * ({scaled_quotient}))::DECIMAL(28,0) * 0.0001"
