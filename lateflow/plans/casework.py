"""Case reports over the staged requests and updates, scored with the stand-in scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateflow.operators import cases
from lateflow.plans import inputs
from lateflow.sources.staged import read_case_requests, read_case_updates


def _created(spark: SparkSession, data_dir: str):
    requests = read_case_requests(spark, data_dir)
    return cases.create_cases(requests, inputs.scores_of(spark, data_dir, requests))


def create_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _created(spark, data_dir).clean


def update_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.update_case_status(_created(spark, data_dir).clean, read_case_updates(spark, data_dir)).clean


def list_cases(spark: SparkSession, data_dir: str, status: str = "Open") -> DataFrame:
    return cases.list_cases(update_case_status(spark, data_dir), status)
