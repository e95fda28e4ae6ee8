"""Reports over events and embeddings: lookups in array and JSON columns, and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import array_element, parse_single_json
from tidewater.operators.visits import visits

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def embedding_component(embeddings: DataFrame, i: int = 0) -> DataFrame:
    """Zero-based component ``i`` of every vector; null when the vector is null or too short."""
    return embeddings.select("vec_id", array_element("embedding", i).alias("component"))


def json_int_value(parsed: str, key: str):
    """Integer stored under ``key`` of a parsed JSON object; null for a missing key, a non-integer or anything but an object.

    Only the looked-up value must be an integer: other keys may hold anything.
    """
    v = F.col(parsed)
    path = "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object & kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "int"))


def event_prop_value(events: DataFrame, key: str = "k") -> DataFrame:
    """Each event's id and the integer stored under ``key`` in its JSON properties."""
    parsed = events.select("event_id", parse_single_json(F.col("props")).alias("_props"))  # a column of its own is parsed once
    return parsed.select("event_id", json_int_value("_props", key).alias("prop_value"))


def event_visits(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits, ended by more than ``gap`` of silence, with their events and purchases; copied events count once."""
    rows = events.distinct().withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    purchase = F.col("event_type").eqNullSafe("purchase").cast("long")
    return visits(rows, "user_id", "ts", gap, {"events": F.lit(1).cast("long"), "purchases": purchase})
