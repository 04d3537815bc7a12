"""Small DataFrames built from a few rows held by the Spark driver (models, traces, one-row summaries)."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def small_frame(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with the schema given as DDL text.

    The rows travel as one Arrow table and become a local table, whose size Spark knows when it plans a join.
    """
    schema = StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)
    columns = [pa.array([row[i] for row in rows], type=field.type) for i, field in enumerate(arrow)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=arrow), schema=schema)
