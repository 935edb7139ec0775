"""Schemas for the source tables, the report and the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
AMOUNT = DoubleType()
QUANTITY = IntegerType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """A table doesn't match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "customer_order": _build_schema(
        customer_order_id=ID,
        parent_customer_order_id=ID,
        customer_id=ID,
        order_status_id=ID,
        location_id=ID,
        order_number=TEXT,
        total_price=AMOUNT,
        discount_amount=AMOUNT,
        invoice_date=TIMESTAMP,
        modified_date=TIMESTAMP,
        action_type=TEXT,
        is_special_order=TEXT,
        return_order_ind=TEXT,
        customer_lvl=TEXT,
    ),
    "order_detail": _build_schema(
        customer_order_detail_id=ID,
        customer_order_id=ID,
        location_part_stock_id=ID,
        quantity=QUANTITY,
        discount=AMOUNT,
        buy_price=AMOUNT,
        sale_price=AMOUNT,
        updated_sale_price=AMOUNT,
        lpo_price=AMOUNT,
        base_sale_price_of_part=AMOUNT,
    ),
    "order_delivery": _build_schema(customer_order_id=ID, delivery_status_id=ID),
    "part_stock": _build_schema(
        location_part_stock_id=ID,
        part_id=ID,
        part_no=TEXT,
        location_id=ID,
        buy_price=AMOUNT,
    ),
    "code_lookup": _build_schema(code_id=ID, kind=TEXT, code=TEXT),
    "special_order": _build_schema(
        so_special_order_id=ID,
        customer_order_id=ID,
        customer_order_detail_id=ID,
        po_id=ID,
        po_ven_part_id=ID,
    ),
    "po_line": _build_schema(
        po_ven_part_id=ID, po_id=ID, po_no=TEXT, vendor_part_id=ID, vendor_id=ID
    ),
    "po_invoice_detail": _build_schema(
        po_invoice_id=ID,
        invoice_number=TEXT,
        posted_date=TIMESTAMP,
        po_id=ID,
        po_ven_part_id=ID,
        shipped_qty=QUANTITY,
        part_price=AMOUNT,
    ),
    "store_transfer": _build_schema(
        part_interstore_transfer_id=ID,
        so_special_order_id=ID,
        from_location_part_stock_id=ID,
    ),
    "ipo_line": _build_schema(
        ipo_id=ID,
        ipo_number=TEXT,
        receive_complete_ind=TEXT,
        part_interstore_transfer_id=ID,
        part_price=AMOUNT,
    ),
}

REPORT_SCHEMA = _build_schema(
    part_id=ID,
    part_no=TEXT,
    order_number=TEXT,
    total_price=AMOUNT,
    discount=AMOUNT,
    buy_price=AMOUNT,
    sale_price=AMOUNT,
    quantity=QUANTITY,
    discount_amount=AMOUNT,
    invoice_date=TIMESTAMP,
    po_no=TEXT,
    invoice_number=TEXT,
    vendor_name=TEXT,
    vendor_id=ID,
    action_type=TEXT,
    is_special_order=TEXT,
    location_code=TEXT,
    customer_order_id=ID,
    customer_id=ID,
    order_status_code=TEXT,
    delivery_status_code=TEXT,
    return_order_ind=TEXT,
    return_order_status=TEXT,
    customer_lvl=TEXT,
    base_sale_price_of_part=AMOUNT,
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.names)

# The pre-migration report lacked two columns and had the names of two ID columns swapped.
ADDED_COLUMNS = ("customer_lvl", "base_sale_price_of_part")
SWAPPED_COLUMN_NAMES = {
    "customer_order_id": "customer_id",
    "customer_id": "customer_order_id",
}
OLD_REPORT_SCHEMA = StructType(
    [
        StructField(SWAPPED_COLUMN_NAMES.get(field.name, field.name), field.dataType)
        for field in REPORT_SCHEMA
        if field.name not in ADDED_COLUMNS
    ]
)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("id", ID, nullable=False),
        *_build_schema(modified_date=TIMESTAMP, code=TEXT, description=TEXT),
    ]
)

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "stored_report": OLD_REPORT_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


def validate_columns(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def schemas_match(actual: StructType, expected: StructType) -> bool:
    """Return whether two schemas have the same column names, types and order."""
    return actual.simpleString() == expected.simpleString()
