"""Read and write wire-format events as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import TableSpec

EXPORTED_EVENTS = TableSpec(
    "exported_events",
    {
        "event_type": "string",
        "schema_version": "int",
        "event_id": "string",
        "order_id": "string",
        "payment_id": "string",
        "user_id": "string",
        "product_id": "string",
        "region": "string",
        "status": "string",
        "amount": "double",
        "event_time": "string",
    },
)


def write_lines(serialized_df: DataFrame, path: str) -> None:
    """Write each ``payload`` as a line of UTF-8 text. Fail if ``path`` already exists."""
    serialized_df.select("payload").write.text(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read exported orders and payments, failing on malformed records to avoid silent data loss."""
    events_df = spark.read.json(path, EXPORTED_EVENTS.ddl, mode="FAILFAST")
    return events_df.withColumn("event_time", F.col("event_time").cast("timestamp"))
