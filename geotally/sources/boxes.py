"""The country box dimension from a user-supplied CSV file.

Any DataFrame with these columns can serve as the boxes of the country
rules, so a team can replace the landed table with better data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

BOX_SCHEMA = StructType([
    StructField("country_id", LongType(), False),
    StructField("country", StringType(), False),
    StructField("min_lon", DoubleType(), False),
    StructField("min_lat", DoubleType(), False),
    StructField("max_lon", DoubleType(), False),
    StructField("max_lat", DoubleType(), False),
    StructField("centre_lon", DoubleType(), False),
    StructField("centre_lat", DoubleType(), False),
])


def read_boxes_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Boxes from CSV, columns in :data:`BOX_SCHEMA` order, longitude first;
    a malformed line fails the read rather than being dropped silently."""
    return (spark.read.schema(BOX_SCHEMA).option("header", header).option("mode", "FAILFAST")
            .csv(path))
