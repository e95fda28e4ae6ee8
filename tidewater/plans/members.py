"""Cleansing of member messages (one JSON object per message) into the typed member table.

Every message is handled on its own: a stateless projection and filter,
shared by the batch job and the stream, with no shuffle and no Python
worker.  The text is parsed once into a VARIANT value, whose per-field type
tells an absent key (no type) from a JSON null ('VOID') and from a value of
each JSON type, which the rules below depend on.

Message rules
-------------
First every ``'`` in the text becomes ``"`` (so a name such as O'Dell
breaks the message).  A message is rejected when the text is not exactly one
JSON object (truncated, array, null, number, empty, trailing text, a key
twice or a bare NaN); when ``name`` or ``email`` is present but not a string
(JSON null included); when ``loyalty_points`` is present but neither a number
nor a boolean; or when ``inserted_at``, ``updated_at`` or ``join_date`` is
present, truthy and not a string.  Falsy means null, false, 0, '', [] or {}.
Unknown keys are allowed.

Field rules for accepted messages
---------------------------------
row_key         text; '' when absent, null when JSON null
name            title case; '' when absent
email           upper case; '' when absent
is_active       false when absent or falsy, true otherwise (the text 'false' too)
loyalty_points  the number as a whole number (true 1, false 0); 0 when absent
loyalty_status  'Gold' when points are strictly above the threshold, else 'General'
inserted_at     'y-M-d H:m:s' text naming a valid time; otherwise ``as_of``
updated_at      the same; otherwise 1970-01-01 00:00:00
last_login      absent: 1970-01-01 00:00:00; JSON null: null; 'yyyy-MM-dd HH:mm:ss' or
                ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]' text: that time; other text: null
join_date       'y-M-d' text naming a valid date; otherwise null
account_age_days whole days from join_date to ``as_of``; 0 without a join date
age, account_balance  the number; 0 / 0.0 when absent; null when JSON null or not a number
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_single_json, title_case

DEFAULT_AS_OF = "2024-04-01 00:00:00"
EPOCH = "1970-01-01 00:00:00"
GOLD_THRESHOLD = 500

MEMBER_COLUMNS = [
    "row_key", "name", "age", "email", "join_date", "last_login", "loyalty_points", "account_balance",
    "is_active", "inserted_at", "updated_at", "loyalty_status", "account_age_days",
]

MEMBER_SCHEMA = (
    "row_key string, name string, age bigint, email string, join_date date, last_login timestamp_ntz, "
    "loyalty_points bigint, account_balance double, is_active boolean, inserted_at timestamp_ntz, "
    "updated_at timestamp_ntz, loyalty_status string, account_age_days bigint"
)

_V = "_msg"
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
KEYS = ("row_key", "name", "age", "email", "join_date", "last_login", "loyalty_points", "account_balance",
        "is_active", "inserted_at", "updated_at")


def _field(key: str) -> Column:
    """The field's value as a VARIANT, extracted once per message in ``parse``."""
    return F.col(f"_f_{key}")


def _kind(key: str) -> Column:
    """Type name of a field: null when absent, 'VOID' for JSON null, else e.g. 'STRING', 'BIGINT'."""
    return F.col(f"_k_{key}")


def _get(key: str, type_name: str) -> Column:
    return F.try_variant_get(_field(key), "$", type_name)


def _is_number(key: str) -> Column:
    kind = _kind(key)
    return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _whole_number(key: str) -> Column:
    """A JSON number as bigint: integers exactly, fractions truncated toward zero."""
    return F.when(_kind(key).isin(*_INTEGER_KINDS), _get(key, "bigint")).otherwise(
        _get(key, "double").try_cast("bigint"))


def _is_falsy(key: str) -> Column:
    """JSON null, false, 0, '', [] or {} (an absent key is not falsy; test presence separately)."""
    kind = _kind(key)
    return (
        (kind == "VOID")
        | ((kind == "BOOLEAN") & ~_get(key, "boolean"))
        | (_is_number(key) & (_get(key, "double") == 0))
        | ((kind == "STRING") & (_get(key, "string") == ""))
        | (kind.startswith("ARRAY") & (F.size(_get(key, "array<variant>")) == 0))
        | (kind.startswith("OBJECT") & (F.size(_get(key, "map<string,variant>")) == 0))
    )


def parse(messages: DataFrame) -> DataFrame:
    """Parse each message once (``'`` swapped for ``"``) and extract every known field and its type.

    Later expressions refer to these columns, so the text is parsed and each
    field looked up once per message however many rules use it.
    """
    parsed = messages.withColumn(_V, parse_single_json(F.translate(F.col("data"), "'", '"')))
    fields = {f"_f_{k}": F.variant_get(F.col(_V), f"$.{k}", "variant") for k in KEYS}
    with_fields = parsed.withColumns(fields)
    return with_fields.withColumns({f"_k_{k}": F.schema_of_variant(F.col(f"_f_{k}")) for k in KEYS})


def _rejection_reason() -> Column:
    """The first failed rule, or null for an accepted message."""
    text = F.translate(F.col("data"), "'", '"')
    # A parsed value whose text starts with '{' (JSON white space aside) is an object.
    blank = " \t\n\r"
    is_object = (F.col(_V).isNotNull() & F.ltrim(text, F.lit(blank)).startswith("{"))
    rules = [
        (~F.coalesce(is_object, F.lit(False)), "not a single JSON object"),
        (_kind("name").isNotNull() & (_kind("name") != "STRING"), "name is not a string"),
        (_kind("email").isNotNull() & (_kind("email") != "STRING"), "email is not a string"),
        (_kind("loyalty_points").isNotNull() & ~_is_number("loyalty_points")
         & (_kind("loyalty_points") != "BOOLEAN"), "loyalty_points is not a number or boolean"),
    ]
    for key in ("inserted_at", "updated_at", "join_date"):
        rules.append((_kind(key).isNotNull() & ~_is_falsy(key) & (_kind(key) != "STRING"),
                      f"{key} is neither a string nor empty"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(rules):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    return reason


def validate(messages: DataFrame) -> DataFrame:
    """Every message with ``accepted`` and, for rejected ones, ``reason``; the parsed fields are kept.

    The result passes through ``observe`` (counts of checked and accepted
    messages, visible in the query's metrics and stream progress).  Spark
    never moves a filter below an observation, so a later filter on
    ``accepted`` runs on the computed flag instead of re-evaluating the
    parse inside the filter.
    """
    checked = (parse(messages).withColumn("reason", _rejection_reason())
               .withColumn("accepted", F.col("reason").isNull()))
    return checked.observe(f"member_messages_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("messages"),
                           F.count_if(F.col("accepted")).alias("accepted"))


def validation(messages: DataFrame) -> DataFrame:
    """message_id, publish_time, accepted for every message."""
    return validate(messages).select("message_id", F.col("publish_time").cast("timestamp_ntz"), "accepted")


def rejected(messages: DataFrame) -> DataFrame:
    """Refused messages with their raw text and the failed rule."""
    return (validate(messages).where(~F.col("accepted"))
            .select("message_id", F.col("publish_time").cast("timestamp_ntz"), "data", "reason"))


def accepted(messages: DataFrame) -> DataFrame:
    """Accepted messages with their parsed value."""
    return validate(messages).where(F.col("accepted"))


def _with_default(key: str, value: Column, default: Column) -> Column:
    return F.when(_kind(key).isNull(), default).otherwise(value)


def identity_columns() -> dict[str, Column]:
    """Expressions for row_key, name, email and is_active of an accepted message."""
    active = F.when(_kind("is_active").isNull() | _is_falsy("is_active"), F.lit(False)).otherwise(F.lit(True))
    return {
        "row_key": _with_default("row_key", _get("row_key", "string"), F.lit("")),
        "name": _with_default("name", title_case(_get("name", "string")), F.lit("")),
        "email": _with_default("email", F.upper(_get("email", "string")), F.lit("")),
        "is_active": active,
    }


def loyalty_columns(threshold: int = GOLD_THRESHOLD) -> dict[str, Column]:
    """Expressions for loyalty_points and loyalty_status."""
    points = (F.when(_kind("loyalty_points").isNull(), F.lit(0).cast("bigint"))
              .when(_kind("loyalty_points") == "BOOLEAN", _get("loyalty_points", "boolean").cast("bigint"))
              .otherwise(_whole_number("loyalty_points")))
    tier = F.when(points > F.lit(threshold), F.lit("Gold")).otherwise(F.lit("General"))
    return {"loyalty_points": points, "loyalty_status": tier}


def _timestamp_text(key: str, fmt: str) -> Column:
    return F.try_to_timestamp(_get(key, "string"), F.lit(fmt)).cast("timestamp_ntz")


def audit_time_columns(as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    """Expressions for inserted_at, updated_at and last_login with their fallbacks."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    lenient = "yyyy-M-d H:m:s"
    login_kind = _kind("last_login")
    # Padded fields only: 'yyyy-MM-dd HH:mm:ss', or ISO with a 'T', an optional fraction and an optional zone (then told in the session's, UTC).
    login = F.coalesce(_timestamp_text("last_login", "yyyy-MM-dd HH:mm:ss"),
                       _timestamp_text("last_login", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"))
    return {
        "inserted_at": F.coalesce(F.when(_kind("inserted_at") == "STRING", _timestamp_text("inserted_at", lenient)),
                                  as_of_ts),
        "updated_at": F.coalesce(F.when(_kind("updated_at") == "STRING", _timestamp_text("updated_at", lenient)),
                                 epoch),
        "last_login": F.when(login_kind.isNull(), epoch).when(login_kind == "STRING", login),
    }


def account_age_columns(as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    """Expressions for join_date and account_age_days relative to ``as_of``."""
    joined = F.when(_kind("join_date") == "STRING", F.try_to_date(_get("join_date", "string"), "yyyy-M-d"))
    as_of_day = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    return {"join_date": joined,
            "account_age_days": F.coalesce(F.datediff(as_of_day, joined), F.lit(0)).cast("bigint")}


def number_columns() -> dict[str, Column]:
    """Expressions for age and account_balance."""
    return {
        "age": F.when(_kind("age").isNull(), F.lit(0).cast("bigint"))
        .when(_is_number("age"), _whole_number("age")),
        "account_balance": F.when(_kind("account_balance").isNull(), F.lit(0.0))
        .when(_is_number("account_balance"), _get("account_balance", "double")),
    }


def identity(messages: DataFrame) -> DataFrame:
    """Normalised key, name, email and active flag of accepted messages."""
    cols = identity_columns()
    return accepted(messages).select("message_id", *[cols[c].alias(c) for c in ("row_key", "name", "email",
                                                                               "is_active")])


def loyalty_tier(messages: DataFrame, threshold: int = GOLD_THRESHOLD) -> DataFrame:
    """Loyalty points and tier of accepted messages."""
    cols = loyalty_columns(threshold)
    return accepted(messages).select("message_id", cols["loyalty_points"].alias("loyalty_points"),
                                     cols["loyalty_status"].alias("loyalty_status"))


def audit_times(messages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Insert, update and last-login times of accepted messages."""
    cols = audit_time_columns(as_of)
    return accepted(messages).select("message_id", *[cols[c].alias(c) for c in ("inserted_at", "updated_at",
                                                                               "last_login")])


def account_age(messages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Join date and whole days of membership of accepted messages."""
    cols = account_age_columns(as_of)
    return accepted(messages).select("message_id", cols["join_date"].alias("join_date"),
                                     cols["account_age_days"].alias("account_age_days"))


def _member_expressions(as_of: str, threshold: int) -> dict[str, Column]:
    return {**identity_columns(), **loyalty_columns(threshold), **audit_time_columns(as_of),
            **account_age_columns(as_of), **number_columns()}


def member_columns(as_of: str = DEFAULT_AS_OF, threshold: int = GOLD_THRESHOLD) -> list[Column]:
    """The thirteen typed member-table columns, computed from the parsed message."""
    cols = _member_expressions(as_of, threshold)
    return [cols[c].alias(c) for c in MEMBER_COLUMNS]


def cleanse(messages: DataFrame, as_of: str = DEFAULT_AS_OF, threshold: int = GOLD_THRESHOLD) -> DataFrame:
    """Accepted messages as rows of the typed member table, in one pass (no shuffle)."""
    return accepted(messages).select(*member_columns(as_of, threshold))


def cleanse_with_rejects(messages: DataFrame, as_of: str = DEFAULT_AS_OF,
                         threshold: int = GOLD_THRESHOLD) -> DataFrame:
    """Accepted and rejected messages side by side, for one sink that keeps both.

    Accepted rows carry the thirteen member columns, rejected rows their
    id, publish time, raw text and reason; ``accepted`` tells them apart.
    """
    checked = validate(messages)
    cols = _member_expressions(as_of, threshold)
    member = [F.when(F.col("accepted"), cols[c]).alias(c) for c in MEMBER_COLUMNS]
    return checked.select(
        *member,
        "message_id", F.col("publish_time").cast("timestamp_ntz").alias("publish_time"),
        F.when(~F.col("accepted"), F.col("data")).alias("data"),
        "reason", "accepted")
