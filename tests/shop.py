"""Test data builder for a synthetic shop. Each test adds only the rows it needs."""

from collections import defaultdict
from datetime import datetime
from itertools import count

from tests.support import make_df, write_tables
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import Sources

EARLIER = datetime(2025, 3, 3, 10)
BUSINESS_DAY_NOON = datetime(2025, 6, 30, 12)

STATUS_IDS = {"PR": 1, "RR": 2, "CR": 3, "OP": 4, "pr ": 5, None: 6}
DELIVERY_STATUS_IDS = {"FD": 1, "PD": 2, "ND": 3, "PU": 4, None: 5}
LOCATION_IDS = {"NORTH": 1, "SOUTH": 2, "north": 3, None: 4, "": 5, "Ö/1 %": 6}
VENDOR_IDS = {"Axle & Co": 1, ' "Bolt",\r\nSons ': 2, None: 3}
UNKNOWN = 9_000_000_999

CODE_LOOKUP = [
    (code_id, kind, code)
    for kind, codes in (
        ("order_status", STATUS_IDS),
        ("delivery_status", DELIVERY_STATUS_IDS),
        ("location", LOCATION_IDS),
        ("vendor", VENDOR_IDS),
    )
    for code, code_id in codes.items()
]


class ShopBuilder:
    """Builds source tables for tests.

    Orders default to a delivered stock sale, and lines to 2 units of stock record 1.
    """

    def __init__(self, spark):
        self._spark = spark
        self._ids = count(100)
        self.tables = defaultdict(list, code_lookup=CODE_LOOKUP)
        self.tables["part_stock"] = [(n, n * 10, f"P-{n}", 2, 4.0) for n in range(1, 6)]

    def add(self, table, **columns):
        assert set(columns) <= set(SCHEMAS[table].names)
        self.tables[table].append(columns)

    def _add_with_id(self, table, columns):
        new_id = next(self._ids)
        self.add(table, **{SCHEMAS[table].names[0]: new_id, **columns})
        return new_id

    def sale(self, deliveries=("FD",), **columns):
        defaults = {
            "customer_id": 7,
            "order_status_id": STATUS_IDS["PR"],
            "location_id": LOCATION_IDS["NORTH"],
            "total_price": 20.0,
            "invoice_date": EARLIER,
            "modified_date": EARLIER,
            "is_special_order": "N",
            "return_order_ind": "N",
            "customer_lvl": "TRADE",
        }
        order = self._add_with_id("customer_order", defaults | columns)
        for code in deliveries:
            status_id = DELIVERY_STATUS_IDS.get(code, UNKNOWN)
            self.add(
                "order_delivery", customer_order_id=order, delivery_status_id=status_id
            )
        return order

    def special_sale(self, action_type, **columns):
        return self.sale(is_special_order="Y", action_type=action_type, **columns)

    def return_of(self, parent, **columns):
        defaults = {
            "return_order_ind": "Y",
            "order_status_id": STATUS_IDS["RR"],
            "deliveries": (),
        }
        return self.sale(parent_customer_order_id=parent, **(defaults | columns))

    def line(self, order, stock=1, **columns):
        defaults = {"quantity": 2, "buy_price": 6.0, "sale_price": 10.0}
        foreign_keys = {"customer_order_id": order, "location_part_stock_id": stock}
        return self._add_with_id("order_detail", defaults | foreign_keys | columns)

    def purchase(self, order, line, *invoices, vendor_id=1, on_file=True):
        """Source a line through a purchase order. Each invoice is (shipped quantity, price)."""
        po_key = {"po_id": next(self._ids), "po_ven_part_id": next(self._ids)}
        line_key = {"customer_order_id": order, "customer_order_detail_id": line}
        self._add_with_id("special_order", line_key | po_key)
        if on_file:
            self.add("po_line", **po_key, po_no="PO-1", vendor_id=vendor_id)
        for shipped_qty, price in invoices:
            invoice = {
                "invoice_number": "IN-1",
                "shipped_qty": shipped_qty,
                "part_price": price,
            }
            self.add("po_invoice_detail", **po_key, **invoice, posted_date=EARLIER)

    def transfer(self, order, line, *ipo_lines, from_stock=2):
        """Source a line through a store transfer. Each IPO line is (number, received flag, price)."""
        line_key = {"customer_order_id": order, "customer_order_detail_id": line}
        foreign_keys = {
            "so_special_order_id": self._add_with_id("special_order", line_key),
            "from_location_part_stock_id": from_stock,
        }
        transfer_id = self._add_with_id("store_transfer", foreign_keys)
        for number, received_flag, price in ipo_lines:
            self.tables["ipo_line"].append(
                (transfer_id, number, received_flag, transfer_id, price)
            )

    def stored_row(self, order, return_order_ind="N", **columns):
        """Add a stored report row. The legacy schema holds the order ID in ``customer_id``."""
        defaults = {
            "customer_id": order,
            "part_no": "stale",
            "return_order_ind": return_order_ind,
        }
        self.add("stored_report", **(defaults | columns))

    def sources(self):
        tables = {name: list(self.tables[name]) for name in SCHEMAS}
        return Sources(
            self._spark, lambda name: make_df(self._spark, SCHEMAS[name], tables[name])
        )

    def write(self, folder):
        return write_tables(folder, self.tables)
