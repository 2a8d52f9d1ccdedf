"""Builders for small input tables of synthetic test data."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Missing keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(data_dir, rows_by_table: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def paragraph(text: str | None) -> dict:
    return {"subtype": "paragraph", "content": text}


def article(docid: str | None, title: str | None, *paragraphs: str, **fields) -> dict:
    return {
        "id": docid,
        "title": title,
        "contents": [paragraph(text) for text in paragraphs],
        **fields,
    }


def articles(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, TABLE_SCHEMAS["articles"], rows)


def queries(spark: SparkSession, *query_texts: str) -> DataFrame:
    return table(spark, "query string", [(query,) for query in query_texts])


def make_delivery(delivery_id: int, offset_hours: float, payload: dict | str) -> tuple:
    return (
        delivery_id,
        START_TIME + timedelta(hours=offset_hours),
        payload if isinstance(payload, str) else json.dumps(payload),
    )


def feed(spark: SparkSession, *deliveries: tuple) -> DataFrame:
    return table(spark, TABLE_SCHEMAS["article_feed"], deliveries)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
