"""Schemas and field lists shared by every job.

The transaction message carries twelve camelCase fields; the relational table
stores the same twelve under snake_case names, with ``totalCost`` stored as
``total_amount``; documents carry the twelve camelCase fields with the date as
epoch milliseconds.
"""

from pyspark.sql import types as T

TOPIC = "financial_transactions"

# The twelve message fields, in the producer's order.
MESSAGE_FIELDS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "totalCost",
    "currency",
    "customerId",
    "transactionDate",
    "paymentMethod",
]

TEXT_FIELDS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productBrand",
    "currency",
    "customerId",
    "paymentMethod",
]
AMOUNT_FIELDS = ["productPrice", "totalCost"]

# camelCase message field -> relational column.
RELATIONAL_NAMES = {
    "transactionId": "transaction_id",
    "productId": "product_id",
    "productName": "product_name",
    "productCategory": "product_category",
    "productPrice": "product_price",
    "productQuantity": "product_quantity",
    "productBrand": "product_brand",
    "totalCost": "total_amount",
    "currency": "currency",
    "customerId": "customer_id",
    "transactionDate": "transaction_date",
    "paymentMethod": "payment_method",
}

# Kafka record layout; also the layout of the offline topic files.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

_FIELD_TYPES = {
    "productPrice": T.DoubleType(),
    "productQuantity": T.IntegerType(),
    "totalCost": T.DoubleType(),
    "transactionDate": T.TimestampType(),
}

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(f, _FIELD_TYPES.get(f, T.StringType())) for f in MESSAGE_FIELDS]
)

# Arrival order of topic records: record time, then partition and offset.
ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]

# Decoded record: the record's position and time, then the twelve fields.
DECODED_COLUMNS = ["partition", "offset", "arrival_ts"] + MESSAGE_FIELDS
# The output column order used by decoded-record queries.
DECODED_OUTPUT = [
    "partition",
    "offset",
    "arrival_ts",
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "totalCost",
    "currency",
    "customerId",
    "transactionDate",
    "paymentMethod",
]

RELATIONAL_COLUMNS = [
    "transaction_id",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "product_brand",
    "total_amount",
    "currency",
    "customer_id",
    "transaction_date",
    "payment_method",
]

RELATIONAL_SCHEMA = T.StructType(
    [
        T.StructField(RELATIONAL_NAMES[f.name], f.dataType)
        for f in TRANSACTION_SCHEMA.fields
    ]
)
RELATIONAL_SCHEMA = T.StructType(
    [RELATIONAL_SCHEMA[c] for c in RELATIONAL_COLUMNS]
)

# Document fields in output order: the message fields with the date as epoch ms.
DOCUMENT_COLUMNS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "totalCost",
    "currency",
    "customerId",
    "transactionDate",
    "paymentMethod",
]
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            f,
            T.LongType() if f == "transactionDate" else _FIELD_TYPES.get(f, T.StringType()),
        )
        for f in DOCUMENT_COLUMNS
    ]
)

SALES_PER_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)
SALES_PER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)
SALES_PER_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)

# Primary keys of the four relational tables.
TABLE_KEYS = {
    "transactions": ["transaction_id"],
    "sales_per_category": ["transaction_date", "category"],
    "sales_per_day": ["transaction_date"],
    "sales_per_month": ["year", "month"],
}
TABLE_SCHEMAS = {
    "transactions": RELATIONAL_SCHEMA,
    "sales_per_category": SALES_PER_CATEGORY_SCHEMA,
    "sales_per_day": SALES_PER_DAY_SCHEMA,
    "sales_per_month": SALES_PER_MONTH_SCHEMA,
}

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
