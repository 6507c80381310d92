"""The statement log as a stream: data statements labelled as they arrive.

Grant, revoke and create rows are kept as state (appended to the store each batch); each
batch's data statements are labelled against all control rows received so far, which in a
log delivered in time order are all the rows at or before the statements' times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.store import TableStore
from tessera.plans.access import DATA_COMMANDS, Entitlements, label_statements
from tessera.streaming.common import file_stream, run_exactly_once

LABEL_COLUMNS = ("log_id", "ts", "session_user", "command", "schema_name", "object_name", "allowed")


def audit_log_stream(spark: SparkSession, feed_dir: str, schema: StructType, store: TableStore, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Label streamed data statements allowed or denied; one label per log_id, ever."""
    def handle(batch: DataFrame, st: TableStore):
        seen = st.read_or_empty("audit_seen_ids", spark.createDataFrame([], "log_id bigint").schema)
        fresh = batch.dropDuplicates(["log_id"]).join(seen, "log_id", "left_anti").persist()
        control_new = fresh.where(F.col("command").isin("GRANT", "REVOKE", "CREATE TABLE"))
        control = st.read_or_empty("audit_control", batch.schema).unionByName(control_new)
        ent = Entitlements(control)
        labels = label_statements(fresh.where(F.col("command").isin(*DATA_COMMANDS)), ent).select(*LABEL_COLUMNS)
        tables = {"audit_labels": labels, "audit_control": control_new, "audit_seen_ids": fresh.select("log_id")}
        return tables, tuple(tables), {}, [fresh]

    run_exactly_once(file_stream(spark, feed_dir, schema, files_per_batch), store, "audit", checkpoint, handle)
    return store.read("audit_labels")
