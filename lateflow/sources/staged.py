"""Readers of the staged Parquet tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lateflow import schemas


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole Parquet table; with a schema, column types are enforced on read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def staged_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, staged_path(data_dir, "stg_orders"), schemas.ORDERS)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, staged_path(data_dir, "stg_deliveries"), schemas.DELIVERIES)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, staged_path(data_dir, "delivery_corrections"), schemas.DELIVERIES)


def read_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, staged_path(data_dir, "order_items"), schemas.ORDER_ITEMS)


def read_case_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, staged_path(data_dir, "case_requests"), schemas.CASE_REQUESTS)


def read_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, staged_path(data_dir, "case_updates"), schemas.CASE_UPDATES)
