"""Pricing analytics: price realisation by level, overrides and discount allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, desc

from tillbook.functions.codes import customer_level, is_sale
from tillbook.functions.dates import month_start
from tillbook.functions.money import to_money, money_sum, safe_divide
from tillbook.functions.pricing import charged_price, is_overridden, sale_amount
from tillbook.operators.joins import skew_join
from tillbook.operators.running import group_sum, position, with_running_aggregates
from tillbook.plans.selections import reportable_orders
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources


def compute_realisation_by_level(sources: Sources) -> DataFrame:
    """Compare charged amounts with list prices for invoiced sales, by price level and month."""
    list_price = col("base_sale_price_of_part")
    sales = (
        reportable_orders(sources)
        .filter(is_sale())
        .select(
            "customer_order_id",
            customer_level().alias("customer_level"),
            month_start("invoice_date").alias("invoice_month"),
        )
    )
    return (
        sources["order_detail"]
        .filter(charged_price().isNotNull() & (col("quantity") > 0) & (list_price > 0))
        .join(sales, "customer_order_id")
        .groupBy("customer_level", "invoice_month")
        .agg(
            count("*").alias("line_count"),
            count_if(is_overridden()).alias("overridden_lines"),
            money_sum(sale_amount()).alias("charged_amount"),
            money_sum(list_price * col("quantity")).alias("base_amount"),
        )
        .withColumn("realisation", safe_divide("charged_amount", "base_amount"))
    )


def allocate_discounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each order's header discount to its lines in proportion to their amounts.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the lines
    with the largest remainders, so an order's shares sum exactly to its discount.
    """
    discounted_orders = orders.filter(col("discount_amount") > 0).select(
        "customer_order_id", _to_cents("discount_amount").alias("discount")
    )
    line_amounts = materialise(
        lines.select(
            "customer_order_detail_id",
            "customer_order_id",
            sale_amount().alias("amount"),
        )
        .join(discounted_orders, "customer_order_id")
        .withColumn("amount", _to_cents("amount")),
        "amounts",
    ).filter((col("amount") > 0) & (col("discount") > 0))
    order_totals = line_amounts.groupBy("customer_order_id").agg(
        F.sum("amount").alias("total")
    )
    numerator = col("discount").cast("decimal(18,0)") * col("amount").cast(
        "decimal(18,0)"
    )
    shares = skew_join(line_amounts, order_totals, "customer_order_id").withColumns(
        {
            "share": call_function("div", numerator, col("total")),
            "remainder": (numerator % col("total")).cast("bigint"),
        }
    )
    ranked = with_running_aggregates(
        shares.drop("total"),
        by=["customer_order_id"],
        order=[desc("remainder"), "customer_order_detail_id"],
        place=position(),
        shared=group_sum("share"),
    )
    extra_cent = (col("place") <= col("discount") - col("shared")).cast("int")
    return ranked.select(
        "customer_order_detail_id",
        "customer_order_id",
        _from_cents(col("amount")).alias("line_amount"),
        _from_cents(col("share") + extra_cent).alias("allocated_discount"),
    )


def _to_cents(amount_col: str) -> Column:
    return (to_money(amount_col) * 100).cast("bigint")


def _from_cents(cents: Column) -> Column:
    return to_money(cents.cast("decimal(18,0)") / 100)
