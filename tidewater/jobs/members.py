"""Member-message jobs (batch).  The streaming ingestion lives in ``tidewater.streaming``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import members
from tidewater.session import scratch_root
from tidewater.sources.tables import Tables, is_folder, table_path
from tidewater.streaming.current_members import follow_members
from tidewater.streaming.members import ingest
from tidewater.streaming.monitor import monitor


def _messages(spark, root):
    return Tables(spark, root).member_messages


def member_message_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accepted flag of every member message."""
    return members.validation(_messages(spark, root))


def member_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Refused member messages with raw text and the failed rule."""
    return members.rejected(_messages(spark, root))


def member_identity(spark: SparkSession, root: str) -> DataFrame:
    """Normalised key, name, email and active flag of accepted messages."""
    return members.identity(_messages(spark, root))


def member_loyalty_tier(spark: SparkSession, root: str, threshold: int = members.GOLD_THRESHOLD) -> DataFrame:
    """Loyalty points and Gold/General tier of accepted messages."""
    return members.loyalty_tier(_messages(spark, root), threshold)


def member_audit_times(spark: SparkSession, root: str, as_of: str = members.DEFAULT_AS_OF) -> DataFrame:
    """Insert, update and last-login times of accepted messages with their fallbacks."""
    return members.audit_times(_messages(spark, root), as_of)


def member_account_age(spark: SparkSession, root: str, as_of: str = members.DEFAULT_AS_OF) -> DataFrame:
    """Join date and whole days of membership of accepted messages."""
    return members.account_age(_messages(spark, root), as_of)


def member_batch_cleanse(spark: SparkSession, root: str, as_of: str = members.DEFAULT_AS_OF) -> DataFrame:
    """Accepted messages as rows of the typed member table, in one pass."""
    return members.cleanse(_messages(spark, root), as_of)


def member_stream_ingest(spark: SparkSession, root: str, as_of: str = members.DEFAULT_AS_OF) -> DataFrame:
    """Ingest the member messages of ``root`` as a stream and return the member table.

    The table may be one file or a folder of part files.  Sink and checkpoint
    sit under the scratch root at a place derived from the source folder and
    ``as_of``, so running the job again resumes the same stream instead of
    starting over.
    """
    home = _stream_home(spark, "members", root, as_of)
    folder, names = _message_files(spark, root)
    return ingest(spark, folder, f"{home}/sink", f"{home}/checkpoint", name_glob=names, as_of=as_of)


def member_current(spark: SparkSession, root: str, as_of: str = members.DEFAULT_AS_OF) -> DataFrame:
    """One current row per member, whatever the order in which messages and repeats of them arrive.

    The messages are read as a stream into stored tables, so another run only
    works in what has arrived since.
    """
    folder, names = _message_files(spark, root)
    return follow_members(spark, folder, _stream_home(spark, "current-members", root, as_of), name_glob=names, as_of=as_of)


def member_stream_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, new messages, repeats and rejections of the message stream per hour of publication."""
    folder, names = _message_files(spark, root)
    return monitor(spark, folder, _stream_home(spark, "message-monitor", root, ""), name_glob=names)


def _stream_home(spark: SparkSession, name: str, root: str, as_of: str) -> str:
    state = hashlib.md5(f"{root}\n{as_of}".encode()).hexdigest()[:16]
    return f"{scratch_root(spark).rstrip('/')}/streams/{name}-{state}"


def _message_files(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and name pattern of the message table, which may be one file or a folder of part files."""
    table = table_path(root, "member_messages")
    return (table, "*") if is_folder(spark, table) else (root, "member_messages.parquet")
