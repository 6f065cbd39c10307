"""Explicit schemas for all inputs. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _schema(
    order_id=LongType(),
    user_id=LongType(),
    eval_set=StringType(),
    order_number=IntegerType(),
    order_dow=IntegerType(),
    order_hour_of_day=IntegerType(),
    days_since_prior_order=DoubleType(),
)
LINES = _schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)
PRODUCTS = _schema(
    product_id=LongType(),
    product_name=StringType(),
    aisle_id=LongType(),
    department_id=LongType(),
)
AISLES = _schema(aisle_id=LongType(), aisle=StringType())
DEPARTMENTS = _schema(department_id=LongType(), department=StringType())
SCORES = _schema(order_id=LongType(), product_id=LongType(), prediction=DoubleType())
VECTORS = _schema(product_id=LongType(), embedding=ArrayType(FloatType()))
CSV_ROWS = _schema(file_name=StringType(), line_no=LongType(), line=StringType())

# Primary keys of the tables that deliveries are upserted into.
TABLE_KEYS = {
    "basket_orders": ["order_id"],
    "prior_lines": ["order_id", "product_id"],
    "products": ["product_id"],
}


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` unless `actual` has every expected column with the right type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
