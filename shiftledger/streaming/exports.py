"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.schema import CORE_FIELDS
from shiftledger.sources.exports import parse_deliveries
from shiftledger.sources.namespace import Namespace
from shiftledger.streaming.runner import StreamJob
from shiftledger.streaming.tables import AppendTable

_DELIVERY_COLUMNS = {"file_name": "STRING", "file_id": "BIGINT"}
_STAGED_COLUMNS = {**_DELIVERY_COLUMNS, "row_no": "BIGINT", **CORE_FIELDS}


def build_csv_ingest_job(deliveries: DataFrame, namespace: Namespace) -> StreamJob:
    """Build the job for ``ingested_records``: records from the latest delivery of each file name.

    Deliveries are logged separately from records, so an empty delivery also supersedes older ones.
    """
    records_table = AppendTable(namespace, "delivered_records", _STAGED_COLUMNS)
    deliveries_table = AppendTable(namespace, "deliveries", _DELIVERY_COLUMNS)
    namespace.declare_view(
        "ingested_records",
        f"""SELECT {', '.join(_STAGED_COLUMNS)} FROM {records_table.name}
            WHERE file_id IN (SELECT max(file_id) FROM {deliveries_table.name} GROUP BY file_name)""",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write records first so a delivery only becomes visible once all its records are readable.
        records_table.append(parse_deliveries(batch_df), batch_id)
        deliveries_table.append(batch_df, batch_id)

    return StreamJob(namespace, "ingested_records", deliveries, apply_batch)
