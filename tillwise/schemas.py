"""The shop's data model. Schemas are always declared, never inferred from data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)


def build_nullable_schema(**columns: DataType) -> StructType:
    """Build a schema with all columns nullable, so invalid rows reach the data quality checks."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS_SCHEMA = build_nullable_schema(
    product_id=TEXT,
    asin=TEXT,
    title=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    price=MONEY,
    launch_date=DATE,
)

CUSTOMERS_SCHEMA = build_nullable_schema(
    customer_id=TEXT,
    customer_code=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    registration_date=DATE,
    country=TEXT,
    state=TEXT,
    city=TEXT,
    age_group=TEXT,
    gender=TEXT,
)

SALES_SCHEMA = build_nullable_schema(
    sale_id=TEXT,
    product_id=TEXT,
    customer_id=TEXT,
    order_date=DATE,
    quantity=INT,
    unit_price=MONEY,
    total_amount=MONEY,
    discount_amount=MONEY,
    shipping_cost=MONEY,
    payment_method=TEXT,
    shipping_address=TEXT,
    order_status=TEXT,
)

REVIEWS_SCHEMA = build_nullable_schema(
    review_id=TEXT,
    product_id=TEXT,
    customer_id=TEXT,
    rating=INT,
    review_text=TEXT,
    review_date=DATE,
    helpful_votes=INT,
    verified_purchase=BOOLEAN,
)

CUSTOMER_SEGMENTS_SCHEMA = build_nullable_schema(
    customer_id=TEXT,
    segment_name=TEXT,
    total_revenue=MONEY_SUM,
    total_orders=LONG,
    avg_order_value=DOUBLE,
    days_since_last_order=INT,
    segment_id=TEXT,
    segment_score=INT,
    lifetime_value=MONEY_SUM,
    acquisition_cost=MONEY,
    churn_probability=DOUBLE,
    last_purchase_date=DATE,
)

# Listed in load order: dimension tables precede the fact tables that reference them.
TABLE_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "sales": SALES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
}
PRIMARY_KEYS = {name: schema.names[0] for name, schema in TABLE_SCHEMAS.items()}
DATE_COLUMNS = {
    "products": "launch_date",
    "customers": "registration_date",
    "sales": "order_date",
    "reviews": "review_date",
}

# Deduplication order per key: keep the latest `received_at`, then the highest `record_no`.
INGESTION_METADATA_SCHEMA = build_nullable_schema(
    received_at=TimestampType(), record_no=LONG
)


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as a string, as in a CSV file."""
    return build_nullable_schema(**dict.fromkeys(schema.names, TEXT))


def with_ingestion_metadata(schema: StructType) -> StructType:
    """Return the schema with the ingestion metadata columns appended."""
    return StructType([*schema, *INGESTION_METADATA_SCHEMA])


RAW_SCHEMAS = {
    name: with_ingestion_metadata(to_string_schema(schema))
    for name, schema in TABLE_SCHEMAS.items()
}


class Shop(NamedTuple):
    """The four tables of one shop.

    Products and customers are unique by primary key. Sales and reviews may contain exact
    duplicate rows. A sale is a single purchase of one product, and is also called an order.
    """

    products: DataFrame
    customers: DataFrame
    sales: DataFrame
    reviews: DataFrame

    def tables(self, prefix: str = "") -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name, with an optional prefix."""
        return {prefix + name: df for name, df in zip(self._fields, self)}
