"""Entry points that run the analytics queries on a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    baskets,
    customers,
    margins,
    order_links,
    parts,
    prices,
    purchasing,
    stores,
)
from tillbook.period import BUSINESS_DATE, FIRST_DAY
from tillbook.plans.report import line_facts
from tillbook.sources.tables import Sources


def daily_location_close(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, sales, returns, cost and margin per store and day."""
    return stores.compute_daily_close(line_facts(Sources.from_folder(spark, folder)))


def location_sales_trend(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Compute daily sales per store with trailing-week, month-to-date and prior-week values."""
    return stores.compute_sales_trend(
        Sources.from_folder(spark, folder), start_date, end_date
    )


def delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each store's weekly sales by delivery stage."""
    return stores.compute_delivery_backlog(Sources.from_folder(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per store over a trailing 28-day window."""
    return stores.active_customers(Sources.from_folder(spark, folder)["customer_order"])


def margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up margins by month, store and sourcing, with subtotals."""
    return margins.rollup(line_facts(Sources.from_folder(spark, folder)))


def order_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the margin of each reported sale, net of returns."""
    return margins.compute_order_margins(line_facts(Sources.from_folder(spark, folder)))


def top_parts_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-earning parts per store."""
    return margins.rank_top_parts(line_facts(Sources.from_folder(spark, folder)))


def approx_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line margin quantiles per store and sourcing."""
    return margins.estimate_rate_quantiles(
        line_facts(Sources.from_folder(spark, folder))
    )


def part_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify parts as A, B or C by their share of net revenue."""
    return parts.assign_abc_classes(line_facts(Sources.from_folder(spark, folder)))


def part_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return rate and time to return for each part."""
    return parts.compute_return_rates(Sources.from_folder(spark, folder))


def stocking_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find parts that a store special-orders often enough to keep in stock."""
    return parts.find_stocking_candidates(Sources.from_folder(spark, folder))


def approx_fast_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent stock records in each store's order lines."""
    sources = Sources.from_folder(spark, folder)
    return parts.estimate_fast_movers(
        sources["customer_order"], sources["order_detail"]
    )


def parts_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of parts frequently bought together, with their lift."""
    return baskets.find_frequent_pairs(Sources.from_folder(spark, folder))


def frequent_part_kits(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of three or four parts that could be sold as kits."""
    return baskets.find_frequent_kits(Sources.from_folder(spark, folder))


def level_price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare charged prices with list prices by customer level and month."""
    return prices.compute_realisation_by_level(Sources.from_folder(spark, folder))


def order_discount_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's header discount across its lines, exact to the cent."""
    sources = Sources.from_folder(spark, folder)
    return prices.allocate_discounts(sources["customer_order"], sources["order_detail"])


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise spend and shipping reliability per vendor."""
    return purchasing.build_vendor_scorecard(Sources.from_folder(spark, folder))


def purchase_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare billed prices with quoted prices by vendor and month."""
    return purchasing.compute_price_variance(Sources.from_folder(spark, folder))


def open_special_orders(
    spark: SparkSession, folder: str, as_of_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find special orders awaiting a shipment or a transfer."""
    return purchasing.find_open_special_orders(
        Sources.from_folder(spark, folder), as_of_date
    )


def interstore_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net value of transfers between each pair of stores."""
    return purchasing.compute_interstore_settlement(Sources.from_folder(spark, folder))


def last_purchase_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stock sale line's replacement cost: the latest vendor price as of the sale."""
    return purchasing.get_last_purchase_price(Sources.from_folder(spark, folder))


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build account statements with a running balance."""
    return customers.build_statements(Sources.from_folder(spark, folder))


def customer_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the price level history of each customer."""
    return customers.build_level_history(
        Sources.from_folder(spark, folder)["customer_order"]
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and spend for customer cohorts grouped by first purchase month."""
    return customers.compute_cohort_retention(Sources.from_folder(spark, folder))


def order_family_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the root sale of each chain of returns and replacements."""
    return order_links.find_root_orders(
        Sources.from_folder(spark, folder)["customer_order"]
    )


def linked_order_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of linked orders that must be recosted or archived together."""
    return order_links.find_linked_groups(Sources.from_folder(spark, folder))
