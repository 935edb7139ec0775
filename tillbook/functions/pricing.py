"""Column expressions for an order line's sale price and expected cost."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_overridden() -> Column:
    """Whether the price was overridden at the point of sale. Zero and below mean "no override"."""
    return col("updated_sale_price") > 0


def charged_price() -> Column:
    """Return the unit price that the customer paid."""
    return when(is_overridden(), col("updated_sale_price")).otherwise(col("sale_price"))


def sale_amount() -> Column:
    """Return the line's total sale amount before discounts."""
    return charged_price() * col("quantity")


def is_quoted() -> Column:
    """Whether a vendor quoted a price for the line. Zero and below mean "no quote"."""
    return col("lpo_price") > 0


def expected_purchase_price() -> Column:
    """Return the unit cost of an uninvoiced purchase: the vendor quote if any, else ``buy_price``."""
    return when(is_quoted(), col("lpo_price")).otherwise(col("buy_price"))


def negate_if(condition: Column, amount: Column) -> Column:
    """Negate ``amount`` where ``condition`` is true."""
    return when(condition, 0 - amount).otherwise(amount)
