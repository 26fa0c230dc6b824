"""Financial reports on cash flow and on earnings by period, channel and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from stallbook.functions.dates import month_start, reported_day
from stallbook.functions.money import DEDUCTIONS, cost_of_goods, coalesce_zero, total
from stallbook.functions.text import listing_id
from stallbook.operators.corrections import find_late_refunds, join_on_list_key
from stallbook.operators.joins import hot_keys, lookup
from stallbook.operators.order_lines import CHRONOLOGICAL_ORDER
from stallbook.operators.ordering import running_total
from stallbook.operators.repeats import (
    get_current_sales,
    deduplicate_exports,
    top_n_per_key,
)
from stallbook.operators.runs import get_snapshot_costs
from stallbook.operators.subtotals import with_subtotals
from stallbook.schemas import MONEY, MONEY_TOTAL
from stallbook.settings import DEFAULTS, Settings
from stallbook.sources.scratch import materialize

# Transaction types that are pivoted into their own columns in the cash report.
_CASH_COLUMNS = {
    "SETTLEMENT": "settled",
    "REFUND": "refunded",
    "CHARGEBACK": "charged_back",
    "PAYOUT": "paid_out",
}
# Amount columns of the profit and loss report, in statement order.
_PROFIT_AMOUNTS = (
    "transaction_amount",
    "sale_amount",
    *DEDUCTIONS,
    "amount_refunded",
    "net_received_amount",
    "product_cost",
)


def _sum_margin() -> Column:
    return total(col("net_received_amount") - col("product_cost")).alias("margin")


def build_sales_statement(sales: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``running_net`` to every line of a stored table, in load and time order."""
    # Break ties between duplicate rows by storage position, so any number of duplicates can span pages.
    sales_with_ids = sales.withColumn("stored_at", monotonically_increasing_id())
    sort_columns = [
        *CHRONOLOGICAL_ORDER,
        "operation_id",
        "net_received_amount",
        "stored_at",
    ]
    return running_total(sales_with_ids, sort_columns, "net_received_amount").select(
        col("position").alias("line_no"),
        *sales.columns,
        col("running_total").cast(MONEY_TOTAL).alias("running_net"),
    )


def compute_profit_and_loss(sales: DataFrame) -> DataFrame:
    """Aggregate sales, deductions and margin by month and channel. A null month or channel marks a subtotal."""
    keys = ["sale_month", "marketplace"]
    lines = sales.withColumn("sale_month", month_start("date_created"))
    base_totals = lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        *[total(name).alias(name) for name in _PROFIT_AMOUNTS],
        count_if(isnull("product_cost")).alias("uncosted_lines"),
        _sum_margin(),
    )
    # Roll up sums from the small base aggregate. Distinct order counts are non-additive, so cube them from the lines.
    measures = [
        total(field.name, field.dataType).alias(field.name)
        for field in base_totals.schema
        if field.name not in keys
    ]
    totals = with_subtotals(base_totals, *keys, *measures)
    order_counts = lines.cube(*keys).agg(
        count_distinct("order_id").alias("order_count")
    )
    report = lookup(totals, order_counts, keys).fillna({"order_count": 0})
    return report.select(
        *keys,
        "line_count",
        "order_count",
        "units",
        *_PROFIT_AMOUNTS,
        "uncosted_lines",
        "margin",
    )


def find_top_and_bottom_skus(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top and bottom `n` SKUs by margin, using only lines with a known product cost."""
    monthly_margins = (
        sales.where(isnotnull("sku") & isnotnull("product_cost"))
        .groupBy(month_start("date_created").alias("sale_month"), "sku")
        .agg(
            _sum_margin(),
            total("sale_amount").alias("revenue"),
            F.sum("quantity").alias("units"),
        )
        .withColumn("side", explode(lit(["best", "worst"])))
    )
    margin_sort_key = when(col("side") == "best", -col("margin")).otherwise(
        col("margin")
    )
    ranked = top_n_per_key(
        monthly_margins, ["sale_month", "side"], [margin_sort_key, "sku"], n
    )
    return ranked.select(
        "sale_month", "side", "place", "sku", "margin", "revenue", "units"
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs with positive revenue, highest first, and classify each by the cumulative share of preceding SKUs."""
    revenues = (
        sales.where(isnotnull("sku"))
        .groupBy("sku")
        .agg(total("sale_amount").alias("revenue"))
    )
    ranked = running_total(
        revenues.where(col("revenue") > 0), [desc("revenue"), "sku"], "revenue"
    )
    cumulative_revenue = col("running_total").cast(MONEY_TOTAL)
    grand_total = col("grand_total").cast(MONEY_TOTAL)
    scaled_prior_revenue = (cumulative_revenue - col("revenue")) * 100
    abc_class = (
        when(scaled_prior_revenue < grand_total * a_percent, "A")
        .when(scaled_prior_revenue < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "sku",
        "revenue",
        col("position").alias("place"),
        (cumulative_revenue.cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Return sales by channel for every calendar day, with rolling, month-to-date and week-ago revenue."""
    daily_sales = materialize(
        sales.groupBy("marketplace", col("date_created").alias("sale_day")).agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            total("sale_amount").alias("revenue"),
        )
    )
    all_days = daily_sales.agg(sequence(F.min("sale_day"), F.max("sale_day"))).scalar()
    date_spine = (
        daily_sales.select("marketplace").distinct().withColumn("sale_day", all_days)
    )
    date_spine = date_spine.withColumn("sale_day", explode("sale_day"))

    channel_window = Window.partitionBy("marketplace").orderBy("sale_day")
    windows = {
        "revenue_7d": channel_window.rowsBetween(-6, 0),
        "revenue_30d": channel_window.rowsBetween(-29, 0),
        "revenue_mtd": Window.partitionBy(
            "marketplace", month_start("sale_day")
        ).orderBy("sale_day"),
    }
    return (
        lookup(date_spine, daily_sales, ["marketplace", "sale_day"])
        .withColumns(
            {name: coalesce_zero(name) for name in ("line_count", "units", "revenue")}
        )
        .withColumns(
            {
                name: F.sum("revenue").over(window).cast(MONEY_TOTAL)
                for name, window in windows.items()
            }
        )
        .withColumn("revenue_week_ago", lag("revenue", 7).over(channel_window))
    )


def compute_refund_rates(sales: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute the share of refunded lines per SKU, counting refunds known at load time and those exported later."""
    refunded_at_load = col("amount_refunded") != 0
    refunded_later = ~refunded_at_load & isnotnull("late_refund")
    lines = sales.where(isnotnull("sku"))
    return (
        join_on_list_key(lines, find_late_refunds(lines, activities))
        .groupBy("sku")
        .agg(
            count("*").alias("line_count"),
            count_if(refunded_at_load).alias("refunded_at_load"),
            count_if(refunded_later).alias("refunded_later"),
            (count_if(refunded_at_load | refunded_later) / count("*")).alias(
                "refund_rate"
            ),
            coalesce_zero(
                F.sum(when(refunded_at_load | refunded_later, col("quantity")))
            ).alias("refunded_units"),
        )
    )


def compute_cash_balance(settlement: DataFrame) -> DataFrame:
    """Compute signed daily cash flows by transaction type and the running balance since the first day."""
    transaction_type = col("transaction_type")
    amount = col("transaction_amount")
    flows = {
        **{
            column: when(transaction_type == name, amount)
            for name, column in _CASH_COLUMNS.items()
        },
        "other_amount": when(
            transaction_type.isNull() | ~transaction_type.isin(*_CASH_COLUMNS), amount
        ),
        "fees": col("mkp_fee_amount"),
        "taxes": col("taxes_amount"),
    }
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("settlement_date")
    return (
        deduplicate_exports(settlement.where(isnotnull("settlement_date")))
        .groupBy("settlement_date")
        .agg(
            count("*").alias("movements"),
            *[total(flow).alias(column) for column, flow in flows.items()],
        )
        .withColumn("net_change", expr(" + ".join(flows)).cast(MONEY_TOTAL))
        .withColumn(
            "balance", F.sum("net_change").over(cumulative_window).cast(MONEY_TOTAL)
        )
    )


def find_sales_below_cost(
    sales_report: DataFrame, listing_costs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unrefunded sales with proceeds below their cost of goods, using the latest cost as of the sale date."""
    superseded_on = lead("cost_date").over(
        Window.partitionBy("listing_id").orderBy("cost_date")
    )
    costs = get_snapshot_costs(listing_costs).withColumnRenamed(
        "snapshot_date", "cost_date"
    )
    is_effective = (col("cost_date") <= col("sold_on")) & (
        isnull("until") | (col("sold_on") < col("until"))
    )
    hot_listings = hot_keys(
        sales_report.withColumn("listing_id", listing_id("item_id", settings)),
        "listing_id",
    )
    return (
        get_current_sales(sales_report)
        .where((col("units") > 0) & (coalesce_zero("refunds") == 0))
        .withColumns(
            {
                "listing_id": listing_id("item_id", settings),
                "sold_on": reported_day("sale_date"),
            }
        )
        .transform(
            lookup,
            costs.withColumn("until", superseded_on),
            "listing_id",
            "inner",
            hot=hot_listings,
        )
        .where(is_effective)
        .withColumn("product_cost", cost_of_goods(col("units"), col("unit_cost")))
        .withColumn("loss", (col("product_cost") - col("total_amount")).cast(MONEY))
        .where(col("loss") > 0)
        .select(
            "sale_no",
            "sku",
            "listing_id",
            "sold_on",
            "units",
            "total_amount",
            "cost_date",
            "product_cost",
            "loss",
        )
    )
