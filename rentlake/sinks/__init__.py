"""Writers: named raw files, Avro purchases and date-partitioned CSV."""

from rentlake.sinks.tables import (
    AVRO_FORMAT,
    PURCHASE_AVRO_SCHEMA,
    read_purchases_avro,
    read_sales_csv,
    write_purchases_avro,
    write_sales_csv,
)

__all__ = [
    "AVRO_FORMAT",
    "PURCHASE_AVRO_SCHEMA",
    "read_purchases_avro",
    "read_sales_csv",
    "write_purchases_avro",
    "write_sales_csv",
]
