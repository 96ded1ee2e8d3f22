"""The four record types and their star schema.

Each type is declared once and drives CSV files, messages, validation and the database tables,
which keeps names, types and constraints consistent across all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Minimum and maximum value of each integer type in the reporting database.
DATABASE_RANGES = {
    "SMALLINT": (-(2**15), 2**15 - 1),
    "INTEGER": (-(2**31), 2**31 - 1),
    "NUMERIC(10)": (-(10**10) + 1, 10**10 - 1),
    "NUMERIC(15)": (-(10**15) + 1, 10**15 - 1),
}


@dataclass(frozen=True)
class Field:
    """A warehouse column, its wire name (used in files and messages) and its constraints."""

    name: str
    wire: str
    type: str
    database_type: str
    required: bool = False
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "STRING"

    @property
    def is_integer(self) -> bool:
        return self.type in ("INT", "BIGINT")

    @property
    def is_numeric(self) -> bool:
        return self.type not in ("STRING", "DATE")


@dataclass(frozen=True)
class RecordType:
    """A record schema with its topic and table. The first field is the key, the second a label."""

    topic: str
    table: str
    fields: tuple[Field, ...]
    headline_amount: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def label(self) -> str:
        return self.fields[1].name

    @property
    def file_name(self) -> str:
        return f"{self.topic}.csv"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def wire_schema(self) -> str:
        return ", ".join(f"{field.wire} {field.type}" for field in self.fields)

    def to_wire(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({field.name: field.wire for field in self.fields})

    def from_wire(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({field.wire: field.name for field in self.fields})


# Topic names, wire names, field order and constraints are fixed by the producers and the database.
PRODUCT = RecordType(
    "Product",
    "fact_product",
    (
        Field("product_id", "productID", "BIGINT", "NUMERIC(15)", required=True),
        Field(
            "product_name",
            "product_name",
            "STRING",
            "VARCHAR",
            required=True,
            max_length=250,
        ),
        Field("brand_id", "brandID", "BIGINT", "NUMERIC(10)", required=True),
        Field("original_price", "original_price", "BIGINT", "INTEGER"),
        Field("discount", "discount", "BIGINT", "INTEGER"),
        Field("price", "price", "BIGINT", "INTEGER"),
        Field("discount_percent", "discount_percent", "DOUBLE", "DOUBLE PRECISION"),
        Field("rating", "rating", "DOUBLE", "DOUBLE PRECISION"),
        Field("review_count", "review_count", "BIGINT", "SMALLINT"),
        Field("quantity_sold", "quantity_sold", "BIGINT", "SMALLINT"),
        Field("shop_id", "shopID", "BIGINT", "INTEGER"),
        Field("date_id", "dateID", "BIGINT", "INTEGER"),
    ),
    headline_amount="price",
)
BRAND = RecordType(
    "Brand",
    "dim_brand",
    (
        Field("brand_id", "brandID", "BIGINT", "NUMERIC(10)", required=True),
        Field(
            "brand_name",
            "brand_name",
            "STRING",
            "VARCHAR",
            required=True,
            max_length=20,
        ),
    ),
)
SHOP = RecordType(
    "Shop",
    "dim_shop",
    (
        Field("shop_id", "Shop_ID", "BIGINT", "INTEGER", required=True),
        Field(
            "shop_name", "shopName", "STRING", "VARCHAR", required=True, max_length=40
        ),
        Field(
            "avg_rating_point",
            "avg_rating_point",
            "DECIMAL(8,4)",
            "DECIMAL(8,4)",
            required=True,
        ),
        Field("days_since_joined", "days_since_joined", "INT", "INTEGER"),
        Field("review_count", "review_count", "BIGINT", "INTEGER"),
        Field("total_follower", "total_follower", "BIGINT", "INTEGER"),
    ),
    headline_amount="total_follower",
)
DATE = RecordType(
    "Date",
    "dim_date",
    (
        Field("date_id", "dateID", "BIGINT", "INTEGER", required=True),
        Field("cal_date", "date", "DATE", "DATE", required=True),
        Field("cal_day", "day", "INT", "INTEGER", required=True),
        Field("cal_month", "month", "INT", "INTEGER", required=True),
        Field("cal_year", "year", "INT", "INTEGER", required=True),
        Field("month_name", "month_name", "STRING", "VARCHAR", max_length=12),
        Field("cal_quarter", "quarter", "INT", "SMALLINT"),
        Field("days_ago", "days_ago", "INT", "INTEGER"),
    ),
    headline_amount="days_ago",
)

DIMENSIONS = (BRAND, SHOP, DATE)
RECORD_TYPES = (PRODUCT, *DIMENSIONS)


def distinct_fields(record_types: Iterable[RecordType]) -> list[Field]:
    """Deduplicate fields by column name. A shared column has the same Spark type everywhere."""
    return list(
        {field.name: field for kind in record_types for field in kind.fields}.values()
    )


@dataclass(frozen=True)
class Star:
    """A star schema: the fact table and its three dimension tables.

    The grain is one row per product listing, not per sale: `quantity_sold` is the listing's
    lifetime total and `date_id` is the date the listing was created.
    """

    products: DataFrame
    brands: DataFrame
    shops: DataFrame
    dates: DataFrame

    @classmethod
    def build(cls, get_table: Callable[[RecordType], DataFrame]) -> Star:
        return cls(*(get_table(kind) for kind in RECORD_TYPES))

    def __getitem__(self, kind: RecordType) -> DataFrame:
        return (self.products, self.brands, self.shops, self.dates)[
            RECORD_TYPES.index(kind)
        ]
