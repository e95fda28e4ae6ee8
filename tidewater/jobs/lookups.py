"""Array and JSON lookup jobs and their SQL statements of the expected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import lookups
from tidewater.sources.tables import Tables


def embedding_component(spark: SparkSession, root: str, i: int = 0) -> DataFrame:
    """Component i of every embedding vector, null when out of range."""
    return lookups.embedding_component(Tables(spark, root).embeddings, i)


EMBEDDING_COMPONENT_SQL = "SELECT vec_id, embedding[1] AS component FROM embeddings"


def event_prop_value(spark: SparkSession, root: str, key: str = "k") -> DataFrame:
    """Integer stored under one key of each event's JSON properties."""
    return lookups.event_prop_value(Tables(spark, root).events, key)


EVENT_PROP_VALUE_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT', 'INTEGER')
            THEN TRY_CAST(json_extract(props, '$.k') AS INTEGER) END AS prop_value
FROM events
"""


def event_visits(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Visits of every user, separated by half an hour of silence."""
    return lookups.event_visits(Tables(spark, root).events, gap)


EVENT_VISITS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, COALESCE(ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, TRUE) AS starts FROM rows),
numbered AS (SELECT *, SUM(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING)::BIGINT AS visit_no FROM marked)
SELECT user_id, visit_no, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS events, COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit_no
"""
