"""Backfills the readings table from overlapping CSV dumps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorline.operators.dump_records import (
    is_malformed_record,
    is_valid_record,
    clear_valid_raw_lines,
)
from rotorline.operators.pruning import filter_to_id_range
from rotorline.session import cached
from rotorline.sources.tables import AppendTable


def restore_missing(
    records: DataFrame, table: AppendTable, quarantine: AppendTable
) -> DataFrame:
    """Insert valid dump records whose ids are missing from ``table`` and return them as stored.

    Records are deduplicated by id, keeping the last one in the latest dump. Existing rows are never
    updated, so reruns are idempotent. Malformed lines are written to ``quarantine`` once each.
    """
    step = table.next_step("restore")
    dedup_window = Window.partitionBy("id").orderBy(
        F.desc("export_id"), F.desc("line_no")
    )
    with cached(clear_valid_raw_lines(records)) as records:
        malformed_records = records.filter(is_malformed_record())
        quarantine.append(
            malformed_records.join(quarantine.read(), ["export_id", "line_no"], "anti")
        )
        valid_records = records.filter(is_valid_record())
        # Spark also applies this filter before the shuffle, so duplicate ids do not cause skew.
        latest_records = valid_records.withColumn(
            "place", F.row_number().over(dedup_window)
        ).filter("place = 1")
        table.append(
            latest_records.join(
                filter_to_id_range(valid_records, table.read()), "id", "anti"
            ),
            step,
        )
    return table.read([step])
