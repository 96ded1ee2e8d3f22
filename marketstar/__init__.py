"""A marketplace warehouse on Spark: from crawled responses to a star schema and its reports."""

from marketstar.schema import BRAND, DATE, PRODUCT, RECORD_TYPES, SHOP, RecordType, Star

__all__ = ["BRAND", "DATE", "PRODUCT", "RECORD_TYPES", "SHOP", "RecordType", "Star"]
