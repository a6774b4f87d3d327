"""A diagnostic consumer that shows raw messages to verify that publishing works.

It uses a separate checkpoint and does not affect the loader's offsets or tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorline.functions.text import decode_utf8
from rotorline.operators.events import payload_size
from rotorline.schema import POSITION_KEY, POSITION_SCHEMA
from rotorline.sources.tables import AppendTable, Step
from rotorline.streaming.runner import Run, BatchWriter


def describe_messages(messages: DataFrame) -> DataFrame:
    """Decode each full payload as UTF-8, or report why it cannot be. JSON is not validated."""
    decoded = messages.withColumn("message_text", decode_utf8(F.col("payload")))
    outcome = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(F.col("message_text").isNull(), "not_utf8")
        .otherwise("text")
    )
    return decoded.select(
        *POSITION_KEY,
        payload_size().alias("payload_bytes"),
        outcome.alias("outcome"),
        "message_text",
    )


def start_message_checker(
    messages: DataFrame, write_batch: BatchWriter, runner: Run
) -> StreamingQuery:
    """Stream decoded messages to a writer such as ``print_messages`` or a table's ``append``."""
    return runner.start(describe_messages(messages), write_batch)


def open_checked_messages_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table that stores all checked messages."""
    columns = "payload_bytes bigint, outcome string, message_text string"
    return AppendTable(spark, path, f"{POSITION_SCHEMA}, {columns}")


def print_messages(checked: DataFrame, step: Step) -> None:
    """Print a batch's messages without truncation, fetching one partition at a time."""
    for row in checked.toLocalIterator():
        text = row.message_text if row.outcome == "text" else f"<{row.outcome}>"
        print(f"{row.partition_no}:{row.msg_offset} {text}", flush=True)
