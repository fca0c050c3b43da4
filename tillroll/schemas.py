"""Column names, declared types and limits of the landed inputs and loaded tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight source fields of an invoice line, in export order, with their
# header names in the shop exports.
SOURCE_FIELDS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]
EXPORT_HEADERS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Length limits of the staging columns.
MAX_INVOICE_NO = 50
MAX_STOCK_CODE = 50
MAX_DESCRIPTION = 500
MAX_COUNTRY = 100

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

LANDED_TEXT = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_FIELDS]
)

TRANSACTION_COLUMNS = [
    "transaction_id",
    "file_name",
    "line_no",
    "invoice_no",
    "stock_code",
    "customer_id",
    "description",
    "quantity",
    "unit_price",
    "total_amount",
    "invoice_date",
    "invoice_year",
    "invoice_month",
    "invoice_day_of_week",
    "country",
    "transaction_type",
    "is_guest_purchase",
]

STAGING_COLUMNS = [
    "file_name",
    "row_number_in_file",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "load_timestamp",
    "data_source",
    "has_missing_customer_id",
    "is_return",
    "total_amount",
]

REJECT_COLUMNS = [
    "file_name",
    "line_no",
    "landed_at",
    "error_type",
    "error_message",
    "raw_data_json",
    "resolved",
]

PRODUCT_COLUMNS = [
    "stock_code",
    "description",
    "total_quantity_sold",
    "total_revenue",
    "average_unit_price",
    "min_unit_price",
    "max_unit_price",
    "first_sale_date",
    "last_sale_date",
    "unique_customers",
    "product_category",
]

CUSTOMER_COLUMNS = [
    "customer_id",
    "country",
    "first_purchase_date",
    "last_purchase_date",
    "total_orders",
    "total_items_purchased",
    "total_amount_spent",
    "average_order_value",
    "customer_segment",
    "days_since_last_purchase",
]

COUNTRY_COLUMNS = [
    "country",
    "country_code",
    "region",
    "total_customers",
    "total_orders",
    "total_revenue",
    "first_order_date",
    "last_order_date",
]

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("execution_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("pipeline_version", T.StringType()),
        T.StructField("execution_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("executed_by", T.StringType()),
        T.StructField("execution_context", T.StringType()),
    ]
)

BATCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_number", T.LongType()),
        T.StructField("start_row", T.LongType()),
        T.StructField("end_row", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)
