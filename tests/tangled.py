"""Synthetic source tables with frequent data quality issues.

Values are drawn from small pools to produce ID collisions, duplicate rows, timestamp ties and
cyclic parent references. Every nullable column is sometimes null, and any foreign key may dangle.
"""

from datetime import datetime, timedelta
from random import Random

from tests.shop import CODE_LOOKUP, UNKNOWN
from tillbook.sources.schemas import AMOUNT, ID, TIMESTAMP, QUANTITY, SCHEMAS, TEXT

# Covers the business date's boundaries, exactly 90 days before it, and a DST gap in some zones.
TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 5, 15, 12),
    datetime(2025, 6, 26, 8),
    datetime(2025, 6, 29, 23, 59, 59, 999999),
    datetime(2025, 6, 30),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
]
# Eighths are exact in binary floating point, so they produce true half-cent rounding ties.
AMOUNTS = [0.0, -0.0, -2.125, 0.004, 0.125, 3.0, 3.0, 4.375, 5.5, 19.99, 250.0]
TEXTS = [
    "",
    " ",
    "trade",
    " TRADE ",
    "Négocié",
    'a "b", c',
    "two\nlines",
    "\\N",
    "部品𠮷",
]
MALFORMED_FLAGS = ["y", "n", "Y ", " Y", "N\t", ""]

ORDERS = 400
LINES = 1700
STOCK = 12
PO_LINES = 50
TRANSFERS = 40


def generate_dirty_tables(seed=0):
    rng = Random(seed)

    def pick_or_null(pool):
        return None if rng.random() < 0.05 else rng.choice(pool)

    def pick_foreign_key(max_id):
        return UNKNOWN if rng.random() < 0.03 else pick_or_null(range(1, max_id + 1))

    def pick_flag(valid_flags):
        return pick_or_null([*valid_flags * 15, *MALFORMED_FLAGS])

    def make_row(table, **overrides):
        pools = {ID: range(1, 9), TEXT: TEXTS, AMOUNT: AMOUNTS, TIMESTAMP: TIMESTAMPS}
        pools[QUANTITY] = [-1, 0, 1, 1, 2, 3, 7]
        return {
            field.name: pick_or_null(pools[field.dataType]) for field in SCHEMAS[table]
        } | overrides

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 6)

    def make_po_line_key(row_id):
        return {
            "po_ven_part_id": row_id,
            "po_id": pick_or_null([(row_id or 0) // 2] * 9 + [1]),
        }

    orders = [
        make_row(
            "customer_order",
            customer_order_id=row_id,
            parent_customer_order_id=rng.choice(
                [pick_foreign_key(ORDERS), pick_foreign_key(12), row_id - 1]
            ),
            customer_id=pick_or_null([1, 1, 1, 2, 3, 4]),
            order_status_id=rng.choice([1, 2, 3, pick_foreign_key(6)]),
            location_id=rng.choice([1, pick_foreign_key(6)]),
            action_type=pick_or_null([*"PPPPPIIIIIS", "p", "i ", "ı"]),
            is_special_order=pick_flag("YYN"),
            return_order_ind=pick_flag("NNY"),
        )
        for row_id in range(1, ORDERS + 1)
    ]
    for order in orders:
        if order["return_order_ind"] == "N" and rng.random() < 0.4:
            order["parent_customer_order_id"] = None
    for order in orders[::40]:
        order["parent_customer_order_id"] = order["customer_order_id"]
    for order in orders:
        parent_id = order["parent_customer_order_id"]
        if parent_id in range(1, ORDERS + 1) and rng.random() < 0.8:
            order["is_special_order"] = orders[parent_id - 1]["is_special_order"]
    lines = [
        make_row(
            "order_detail",
            customer_order_detail_id=row_id,
            customer_order_id=pick_foreign_key(ORDERS),
            location_part_stock_id=pick_foreign_key(rng.choice([4, STOCK])),
        )
        for row_id in range(1, LINES + 1)
    ]
    special_orders = [
        {
            "so_special_order_id": row_id,
            "customer_order_id": pick_or_null([line["customer_order_id"]] * 9 + [1]),
            "customer_order_detail_id": pick_or_null(
                [line["customer_order_detail_id"]] * 20 + [UNKNOWN]
            ),
            **make_po_line_key(pick_foreign_key(PO_LINES + 10)),
        }
        for row_id, line in enumerate(rng.choices(lines, k=LINES), 1)
    ]
    transfer_keys = {
        (rng.randint(1, TRANSFERS), pick_foreign_key(len(special_orders)))
        for _ in special_orders
    }
    steps = [f"Step {number}" for number in (1, 1, 2, 7, 12, 13)] + [
        "Step end",
        "STEP END ",
    ]
    log_codes = ["EOD Event", "EOD Event", "eod event ", " EOD Event"]
    log_times = [
        ts + timedelta(seconds=half_seconds / 2)
        for ts in TIMESTAMPS
        for half_seconds in range(9)
    ]
    return {
        "customer_order": orders,
        "order_detail": lines,
        "order_delivery": with_duplicates(
            [(pick_foreign_key(ORDERS), pick_foreign_key(5)) for _ in range(2 * ORDERS)]
        ),
        "part_stock": [
            make_row(
                "part_stock", location_part_stock_id=row_id, part_id=row_id % 9 or None
            )
            for row_id in range(1, STOCK + 1)
        ],
        "code_lookup": CODE_LOOKUP,
        "special_order": special_orders,
        "po_line": [
            make_row(
                "po_line", **make_po_line_key(row_id), vendor_id=pick_foreign_key(4)
            )
            for row_id in range(1, PO_LINES + 1)
        ],
        "po_invoice_detail": with_duplicates(
            [
                make_row(
                    "po_invoice_detail",
                    **make_po_line_key(pick_foreign_key(PO_LINES + 5)),
                )
                for _ in range(110)
            ]
        ),
        "store_transfer": with_duplicates(
            [(*key, pick_foreign_key(STOCK)) for key in sorted(transfer_keys, key=str)]
        ),
        "ipo_line": with_duplicates(
            [
                make_row(
                    "ipo_line",
                    part_interstore_transfer_id=pick_foreign_key(TRANSFERS),
                    receive_complete_ind=pick_flag("YN"),
                )
                for _ in range(50)
            ]
        ),
        "stored_report": with_duplicates(
            [
                make_row(
                    "stored_report",
                    customer_id=pick_foreign_key(ORDERS + 20),
                    return_order_ind=pick_flag("NY"),
                )
                for _ in range(400)
            ]
        ),
        "run_log": with_duplicates(
            [
                (
                    0,
                    pick_or_null(log_times),
                    pick_or_null(log_codes),
                    pick_or_null(steps),
                )
                for _ in range(90)
            ]
        ),
    }
