"""Ten register rows covering the cleaning rules' edge cases (all values made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from registerkit.schema import RAW_SCHEMA

NBSP = "\u00a0"

# house_id, latitude, longitude, maintenance_year, square, population, region,
# locality_name, address, full_address, communal_service_id, description
EDGE_ROWS = [
    ("1", "55.75", "37.61", "1960", "2 661.10", "120", "Север", "Мирный", "ул. Лесная, д. 1", None, "10.0", 'Дом "А"'),
    ("2", "55,80", "37,70", "1969.9", f"2{NBSP}661,10", "12.7", " Север ", "Мирный", "д. 2", None, "11", None),
    ("3", None, "37.00", "1800", "60", "—", "Север", "Бор", "д. 3", None, "—", None),
    ("4", "54.10", None, "1799", "60.01", "0", "Юг", "Мирный", "д. 4", None, None, None),
    ("5", None, None, "2025", "0", "5", "Юг", "Ключи", "д. 5", None, None, None),
    ("6", "53.00", "40.00", "2026", "0.00", "5", "Юг", "Ключи", "д. 6", None, None, None),
    ("7", "52.00", "41.00", "—", "1,234.56", None, "Восток", "Бор", "д. 7", None, None, None),
    ("8", "51.00", "42.00", "1 970", "75.5", None, "Запад", None, "д. 8", None, None, None),
    ("9", "50.00", "43.00", "1981", "9000", None, "  ", "Бор", "д. 9", None, None, None),
    ("1 000", "49.00", "44.00", None, "—", None, "Север", None, "д. 10", None, None, None),
]

LINEAGE_SCHEMA = StructType(
    RAW_SCHEMA.fields + [StructField("source_file", StringType()), StructField("line_no", LongType())]
)


def edge_frame(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    """The rows with lineage columns: one export file, lines 2 onward."""
    data = [(*r, "edge.csv", i + 2) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LINEAGE_SCHEMA)
