"""Column layouts of the RAW, STAGE and PROD layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 raw columns in file order, with their Spark types.  Integer columns are 64-bit.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.LongType()),
    ("age", T.LongType()),
    ("gender", T.StringType()),
    ("marital_status", T.StringType()),
    ("education_level", T.StringType()),
    ("geographic_information", T.StringType()),
    ("occupation", T.StringType()),
    ("income_level", T.LongType()),
    ("behavioral_data", T.StringType()),
    ("purchase_history", T.StringType()),
    ("interactions_with_customer_service", T.StringType()),
    ("insurance_products_owned", T.StringType()),
    ("coverage_amount", T.LongType()),
    ("premium_amount", T.LongType()),
    ("policy_type", T.StringType()),
    ("customer_preferences", T.StringType()),
    ("preferred_communication_channel", T.StringType()),
    ("preferred_contact_time", T.StringType()),
    ("preferred_language", T.StringType()),
    ("segmentation_group", T.StringType()),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_INTEGER_COLUMNS: list[str] = [n for n, t in RAW_COLUMNS if isinstance(t, T.LongType)]

# Header line of an uploaded file: the spaced column names, in file order.
RAW_HEADER_NAMES: list[str] = [
    "Customer ID", "Age", "Gender", "Marital Status", "Education Level",
    "Geographic Information", "Occupation", "Income Level", "Behavioral Data",
    "Purchase History", "Interactions with Customer Service", "Insurance Products Owned",
    "Coverage Amount", "Premium Amount", "Policy Type", "Customer Preferences",
    "Preferred Communication Channel", "Preferred Contact Time", "Preferred Language",
    "Segmentation Group",
]

# Staged table: customer_sk first, customer_id renamed, purchase_history parsed to a date.
STAGED_COLUMNS: list[tuple[str, T.DataType]] = [("customer_sk", T.LongType())] + [
    ("source_customer_id" if n == "customer_id" else n,
     T.DateType() if n == "purchase_history" else t)
    for n, t in RAW_COLUMNS
]
STAGED_NAMES: list[str] = [n for n, _ in STAGED_COLUMNS]
STAGED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGED_COLUMNS])

DIM_CUSTOMER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customer_sk", T.LongType()),
    ("source_customer_id", T.LongType()),
    ("age", T.LongType()),
    ("gender", T.StringType()),
    ("marital_status", T.StringType()),
    ("education_level", T.StringType()),
    ("geographic_information", T.StringType()),
    ("occupation", T.StringType()),
    ("income_level", T.LongType()),
    ("behavioral_data", T.StringType()),
    ("last_purchase_date", T.DateType()),
    ("interactions_with_customer_service", T.StringType()),
    ("insurance_products_owned", T.StringType()),
    ("customer_preferences", T.StringType()),
    ("preferred_communication_channel", T.StringType()),
    ("preferred_contact_time", T.StringType()),
    ("preferred_language", T.StringType()),
    ("segmentation_group", T.StringType()),
]
DIM_CUSTOMER_NAMES: list[str] = [n for n, _ in DIM_CUSTOMER_COLUMNS]
DIM_CUSTOMER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DIM_CUSTOMER_COLUMNS])

# Published widths (characters) of the customer dimension's text columns.
DIM_CUSTOMER_WIDTHS: dict[str, int] = {
    "gender": 6,
    "marital_status": 10,
    "education_level": 30,
    "geographic_information": 50,
    "occupation": 20,
    "behavioral_data": 10,
    "interactions_with_customer_service": 20,
    "insurance_products_owned": 10,
    "customer_preferences": 20,
    "preferred_communication_channel": 20,
    "preferred_contact_time": 10,
    "preferred_language": 15,
    "segmentation_group": 10,
}

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType(), True),
    T.StructField("date", T.DateType(), True),
])
DIM_GEOGRAPHY_SCHEMA = T.StructType([
    T.StructField("subdivision_id", T.StringType(), True),
    T.StructField("subdivision_name", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
])
DIM_INSURANCE_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("insurance_product_id", T.StringType(), True),
    T.StructField("insurance_product_name", T.StringType(), True),
])
DIM_POLICY_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType(), True),
    T.StructField("policy_type", T.StringType(), True),
])
FACT_SCHEMA = T.StructType([
    T.StructField("customer_sk", T.LongType(), True),
    T.StructField("geographic_id", T.StringType(), True),
    T.StructField("policy_id", T.StringType(), True),
    T.StructField("purchase_date", T.IntegerType(), True),
    T.StructField("insurance_product", T.StringType(), True),
    T.StructField("coverage_amount", T.LongType(), True),
    T.StructField("premium_amount", T.LongType(), True),
])

STAGED_TABLE = "stg_customer_segmentation_data"
FACT_TABLE = "fact_insurance_transactions"

# Production tables: name -> (schema, upsert key, columns the files are clustered by).
PROD_TABLES: dict[str, tuple[T.StructType, str, list[str]]] = {
    "dim_customer": (DIM_CUSTOMER_SCHEMA, "customer_sk",
                     ["segmentation_group", "insurance_products_owned"]),
    "dim_date": (DIM_DATE_SCHEMA, "date_key", []),
    "dim_geography": (DIM_GEOGRAPHY_SCHEMA, "subdivision_id", []),
    "dim_insurance_products": (DIM_INSURANCE_PRODUCTS_SCHEMA, "insurance_product_id", []),
    "dim_policy": (DIM_POLICY_SCHEMA, "policy_id", []),
    FACT_TABLE: (FACT_SCHEMA, "customer_sk", ["insurance_product"]),
}
DIMENSIONS: list[str] = ["dim_customer", "dim_date", "dim_geography",
                         "dim_insurance_products", "dim_policy"]

# Storage notification for an object written to the landing folder.
NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("event_name", T.StringType(), True),
    T.StructField("file_path", T.StringType(), True),
    T.StructField("file_version", T.IntegerType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

# One line of one version of a landed file.
LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("file_version", T.IntegerType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

# Published widths (characters) of the text columns of the staged star tables.
PUBLISHED_WIDTHS: dict[str, dict[str, int]] = {
    "dim_customer": DIM_CUSTOMER_WIDTHS,
    "dim_geography": {"subdivision_id": 8, "subdivision_name": 50, "country": 2},
    "dim_insurance_products": {"insurance_product_id": 1, "insurance_product_name": 10},
    "dim_policy": {"policy_id": 1, "policy_type": 10},
    FACT_TABLE: {"geographic_id": 50, "policy_id": 10, "insurance_product": 10},
}
