"""Validate order headers before a refresh.

The report silently drops malformed orders and never refreshes those with a null ``modified_date``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, bool_or, col, size, when

from tillbook.functions.codes import YES, is_return, is_sale, is_yes_or_no, sourcing
from tillbook.operators.joins import flag_matches, union_with_label
from tillbook.plans.selections import returns_with_parent
from tillbook.sources.publication import Publication
from tillbook.sources.tables import Sources

_QUARANTINE = "quarantine"
_VALID = "valid"


def _violation_conditions() -> dict[str, Column]:
    """Map each validation rule name to the condition that violates it."""
    return {
        "return_flag": ~is_yes_or_no("return_order_ind"),
        "special_flag": ~is_yes_or_no("is_special_order"),
        "action_type": is_sale()
        & (col("is_special_order") == YES)
        & sourcing().isNull(),
        "status": ~col("status_known"),
        "location": ~col("location_known"),
        "modified_date": col("modified_date").isNull(),
        "parent": is_return() & ~col("has_parent"),
        "lines": ~col("has_lines"),
        "delivery": ~col("has_delivery"),
    }


def find_invalid_orders(sources: Sources) -> DataFrame:
    """Return orders that fail validation, with the violated rule names in ``broken_rules``."""
    orders = sources["customer_order"]
    tables_by_flag = {
        "has_lines": sources["order_detail"],
        "has_delivery": sources["order_delivery"],
        "has_parent": returns_with_parent(sources),
    }
    ids_by_flag = {
        flag: df.select("customer_order_id") for flag, df in tables_by_flag.items()
    }
    existence_flags = (
        union_with_label("shows", ids_by_flag)
        .groupBy("customer_order_id")
        .agg(*(bool_or(col("shows") == flag).alias(flag) for flag in tables_by_flag))
    )
    violations = array(
        *(when(condition, rule) for rule, condition in _violation_conditions().items())
    )
    return (
        orders.join(existence_flags, "customer_order_id", "left")
        .fillna(False, list(tables_by_flag))
        .transform(
            flag_matches,
            sources.codes("order_status"),
            ["order_status_id"],
            "status_known",
        )
        .transform(
            flag_matches, sources.codes("location"), ["location_id"], "location_known"
        )
        .select(*orders.columns, array_compact(violations).alias("broken_rules"))
        .filter(size("broken_rules") > 0)
    )


class ValidatedOrderTables(Publication):
    """All orders, split into a quarantine table and a valid table that are published together."""

    def screen(self, sources: Sources) -> None:
        """Validate the orders and publish both tables."""
        orders = sources["customer_order"]
        invalid_orders = find_invalid_orders(sources)
        with self.draft() as draft:
            quarantined = draft.write(invalid_orders, _QUARANTINE)
            draft.write(orders.join(quarantined, "customer_order_id", "anti"), _VALID)
            draft.publish()

    def quarantined(self) -> DataFrame:
        """Read the orders that failed validation, with their ``broken_rules``."""
        return self.spark.read.parquet((self.current_folder() / _QUARANTINE).path)

    def valid(self) -> DataFrame:
        """Read the orders that passed validation, unchanged."""
        return self.spark.read.parquet((self.current_folder() / _VALID).path)
