"""Member message cleansing against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from member_rules import accepted as py_accepted
from member_rules import member_row

from tidewater.jobs import members as jobs
from tidewater.plans import members
from tidewater.sources.tables import read_table

AS_OF = dt.datetime(2024, 4, 1)


def _messages(spark, which):
    return read_table(spark, f"{os.environ['TEST_DATA_DIR']}/{which}", "member_messages")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validation_matches_rules(spark, which):
    msgs = _messages(spark, which)
    got = {(r.message_id, r.publish_time): r.accepted for r in members.validation(msgs).collect()}
    want = {(r.message_id, r.publish_time): py_accepted(r.data) for r in msgs.collect()}
    assert len(got) == len(want)
    diff = [k for k in want if got[k] != want[k]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batch_cleanse_matches_rules(spark, which):
    msgs = _messages(spark, which)
    got = sorted(tuple(r) for r in members.cleanse(msgs).collect())
    want = sorted(tuple(member_row(r.data, AS_OF)[c] for c in members.MEMBER_COLUMNS)
                  for r in msgs.collect() if py_accepted(r.data))
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:3]


def test_rejects_and_accepts_split_the_input(spark, odd):
    msgs = read_table(spark, odd, "member_messages")
    rej = jobs.member_rejected_messages(spark, odd)
    ok = jobs.member_identity(spark, odd)
    assert rej.count() + ok.count() == msgs.count()
    assert rej.where("reason IS NULL").count() == 0


# The messages below are made up for the test.
HAND_CASES = [
    ('{"name": "aNNe-marie", "email": "a@b.c"}', True),
    ("{'name': 'O'Dell'}", False),
    ('{"name": null}', False),
    ('{"loyalty_points": "600"}', False),
    ('{"loyalty_points": true}', True),
    ('{"inserted_at": 123}', False),
    ('{"inserted_at": 0}', True),
    ('{"join_date": []}', True),
    ('{"join_date": [1]}', False),
    ('{"a": 1} trailing', False),
    ('{"a": 1, "a": 2}', False),
    ('[{"a": 1}]', False),
    ("null", False),
    ("", False),
    ('{"age": NaN}', False),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(str(i), dt.datetime(2024, 3, 1), d) for i, (d, _) in enumerate(HAND_CASES)],
                               "message_id string, publish_time timestamp, data string")
    got = {r.message_id: r.accepted for r in members.validation(df).collect()}
    for i, (d, ok) in enumerate(HAND_CASES):
        assert got[str(i)] == ok, d
        assert py_accepted(d) == ok, d


def test_title_case_and_active_flag(spark):
    rows = [("1", dt.datetime(2024, 3, 1), '{"name": "aNNe-marie ünal-ßøren", "is_active": "false"}'),
            ("2", dt.datetime(2024, 3, 1), '{"name": "x", "is_active": 0}')]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp, data string")
    out = {r.message_id: r for r in members.identity(df).collect()}
    assert out["1"].name == "Anne-Marie Ünal-Ssøren"
    assert out["1"].is_active is True and out["2"].is_active is False


def test_audit_time_fallbacks(spark):
    # Made-up messages covering each time rule.
    rows = [
        ("1", '{"inserted_at": "2024-3-1 1:2:3", "updated_at": "yesterday", "last_login": "2024-03-01T01:02:03"}'),
        ("2", '{"inserted_at": "2024-03-08T05:12:36", "last_login": null}'),
        ("3", '{"inserted_at": "", "updated_at": "2024-02-30 00:00:00", "last_login": "2024-3-1 1:2:3"}'),
        ("4", '{"inserted_at": 0, "updated_at": null}'),
        ("5", '{"last_login": "2024-03-01T01:02:03Z"}'),
        ("6", '{"last_login": "2024-03-01T01:02:03.25+02:00"}'),
        ("7", '{"last_login": "2024-03-01T01:02:03 somewhere"}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2024, 3, 1), d) for i, d in rows],
                               "message_id string, publish_time timestamp, data string")
    got = {r.message_id: r for r in members.audit_times(df).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert (got["1"].inserted_at, got["1"].updated_at, got["1"].last_login) == (
        dt.datetime(2024, 3, 1, 1, 2, 3), epoch, dt.datetime(2024, 3, 1, 1, 2, 3))
    assert (got["2"].inserted_at, got["2"].updated_at, got["2"].last_login) == (AS_OF, epoch, None)
    assert (got["3"].inserted_at, got["3"].updated_at, got["3"].last_login) == (AS_OF, epoch, None)
    assert (got["4"].inserted_at, got["4"].updated_at, got["4"].last_login) == (AS_OF, epoch, epoch)
    assert got["5"].last_login == dt.datetime(2024, 3, 1, 1, 2, 3)
    assert got["6"].last_login == dt.datetime(2024, 2, 29, 23, 2, 3, 250000)
    assert got["7"].last_login is None
    assert all(member_row(d, AS_OF)["last_login"] == got[i].last_login for i, d in rows)
