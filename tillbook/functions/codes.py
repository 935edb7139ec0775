"""Flags and status codes of the order database, and predicates on them."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim, translate, trim, upper, when

# Values as the order database stores them.
YES = "Y"
NO = "N"
FROM_VENDOR = "P"
FROM_OTHER_STORE = "I"
REPORTABLE_STATUSES = ("PR", "RR", "CR")
DELIVERED_STATUSES = ("FD", "PU")
PARTLY_DELIVERED = "PD"

# Sourcing types: store inventory, vendor purchase or inter-store transfer.
STOCK = "stock"
PURCHASE = "purchase"
TRANSFER = "transfer"
SOURCINGS = (STOCK, PURCHASE, TRANSFER)

ColumnResolver = Callable[[str], Column]
"""Maps a flag or code column name to the expression used in comparisons."""


def exact(name: str) -> Column:
    """Return a code column unchanged, for case- and whitespace-sensitive comparison."""
    return col(name)


def loose(name: str) -> Column:
    """Normalise a code so comparisons ignore ASCII case and trailing spaces, as in many databases."""
    return translate(rtrim(name), string.ascii_lowercase, string.ascii_uppercase)


def is_sale(spelling: ColumnResolver = exact) -> Column:
    """Whether an order is flagged as a sale."""
    return spelling("return_order_ind") == NO


def is_return(spelling: ColumnResolver = exact) -> Column:
    """Whether an order is flagged as a return."""
    return spelling("return_order_ind") == YES


def is_reportable(spelling: ColumnResolver = exact) -> Column:
    """Whether ``order_status_code`` is a status included in the report."""
    return spelling("order_status_code").isin(*REPORTABLE_STATUSES)


def is_received(spelling: ColumnResolver = exact) -> Column:
    """Whether a transfer order has been received by the requesting store."""
    return spelling("receive_complete_ind").eqNullSafe(YES)


def is_sourced_by(way: str, spelling: ColumnResolver = exact) -> Column:
    """Whether an order's flags match the sourcing type ``way``, one of ``SOURCINGS``."""
    special_order_flag = spelling("is_special_order")
    if way == STOCK:
        return special_order_flag == NO
    action_type = {PURCHASE: FROM_VENDOR, TRANSFER: FROM_OTHER_STORE}[way]
    return (special_order_flag == YES) & (spelling("action_type") == action_type)


def sourcing(spelling: ColumnResolver = exact) -> Column:
    """Return an order's sourcing type from ``SOURCINGS``, or null if its flags match none."""
    return (
        when(is_sourced_by(STOCK, spelling), STOCK)
        .when(is_sourced_by(PURCHASE, spelling), PURCHASE)
        .when(is_sourced_by(TRANSFER, spelling), TRANSFER)
    )


def null_as_false(condition: Column) -> Column:
    """Treat null as false so that the condition can be safely negated or reported."""
    return condition.eqNullSafe(True)


def is_yes_or_no(name: str) -> Column:
    """Whether a flag is ``YES`` or ``NO``; never null."""
    return null_as_false(col(name).isin(YES, NO))


def customer_level() -> Column:
    """Normalise the manually entered price level by trimming and uppercasing it."""
    return upper(trim("customer_lvl"))
