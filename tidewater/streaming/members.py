"""Streaming ingestion of member messages into the typed member table.

The stream reads message files from a folder, applies the same stateless
cleansing as the batch job (``plans.members``) and appends every message to
one Parquet sink partitioned by ``accepted``:

    <sink>/accepted=true/   rows of the typed thirteen-column member table
    <sink>/accepted=false/  rejected messages with raw text and reason

One sink and one checkpoint cover both outputs, so a restart after a stop at
any point resumes from the last committed micro-batch: the file sink's log
makes each batch visible exactly once, and no message is lost or written
twice.  Messages are handled one at a time, with no state, watermark or
deduplication: late and redelivered messages are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans import members

MESSAGE_SCHEMA = "message_id string, publish_time timestamp, data string"


def read_messages(spark: SparkSession, folder: str, name_glob: str = "*",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Message files in ``folder`` (Parquet, one message per row) as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_ingest(stream: DataFrame, sink: str, checkpoint: str, as_of: str = members.DEFAULT_AS_OF,
                 available_now: bool = True) -> StreamingQuery:
    """Cleanse the message stream and append it to the partitioned sink."""
    out = members.cleanse_with_rejects(stream, as_of)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .partitionBy("accepted")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _sink_rows(spark: SparkSession, sink: str) -> DataFrame:
    """All rows of the sink, read with its declared schema so that an empty sink is an empty table."""
    schema = members.cleanse_with_rejects(spark.createDataFrame([], MESSAGE_SCHEMA), members.DEFAULT_AS_OF).schema
    return spark.read.schema(schema).parquet(sink)


def member_table(spark: SparkSession, sink: str) -> DataFrame:
    """The accepted part of the sink as the typed member table."""
    return (_sink_rows(spark, sink).where(F.col("accepted").cast("boolean"))
            .select(*[F.col(c) for c in members.MEMBER_COLUMNS]))


def rejected_messages(spark: SparkSession, sink: str) -> DataFrame:
    """The rejected part of the sink: id, publish time, raw text and reason."""
    return (_sink_rows(spark, sink).where(~F.col("accepted").cast("boolean"))
            .select("message_id", "publish_time", "data", "reason"))


def ingest(spark: SparkSession, folder: str, sink: str, checkpoint: str, name_glob: str = "*",
           as_of: str = members.DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available now, wait for it, and return the member table."""
    query = start_ingest(read_messages(spark, folder, name_glob, max_files_per_trigger), sink, checkpoint, as_of)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return member_table(spark, sink)
