"""Array and JSON lookups, and the file loads on files the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from table_comparison import assert_same_bag, duck

from tidewater.jobs import lookups
from tidewater.etl import energy, ports


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(lookups.embedding_component, lookups.EMBEDDING_COMPONENT_SQL),
                                     (lookups.event_prop_value, lookups.EVENT_PROP_VALUE_SQL)],
                         ids=["embedding", "prop"])
def test_lookup_jobs_match_sql(spark, job, sql, which):
    root = f"{os.environ['TEST_DATA_DIR']}/{which}"
    assert_same_bag(job(spark, root), duck(root), sql)


def test_prop_value_only_takes_integers(spark):
    from tidewater.plans.lookups import event_prop_value
    rows = [(1, '{"k": 5, "x": "a"}'), (2, '{"k": 1.5}'), (3, '{"k": "7"}'), (4, "[1]"), (5, None), (6, "{bad"),
            (7, '{"K": 3}')]
    df = spark.createDataFrame(rows, "event_id bigint, props string")
    got = dict(event_prop_value(df).collect())
    assert got == {1: 5, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_short_embeddings_give_null(spark):
    from tidewater.plans.lookups import embedding_component
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, None)], "vec_id bigint, embedding array<float>")
    assert dict(embedding_component(df, 1).collect()) == {1: 2.0, 2: None, 3: None}


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_energy_extract_filters_and_fails_on_bad_time(spark, tmp_path):
    # The readings below are made up for the test.
    src = tmp_path / "readings.csv"
    _write(src, ["reading_id,date_time,load_type,day_of_week",
                 "1,3/6/2023 9:15,Light_Load,Saturday",
                 "2,3/6/2023 10:15,Other_Load,Saturday",
                 "3,4/7/2023 9:15,Light_Load,Saturday",
                 "4,10/6/2023 23:15,Light_Load,Other",
                 "5,17/6/2023 0:15,Light_Load,Saturday"])
    out = energy.extract(spark, str(src), str(tmp_path / "out"))
    assert out.columns == ["READING_ID", "DATE_TIME", "LOAD_TYPE", "DAY_OF_WEEK"]
    assert sorted((r.READING_ID, r.DATE_TIME) for r in out.collect()) == [
        (1, dt.datetime(2023, 6, 3, 9, 15)), (5, dt.datetime(2023, 6, 17, 0, 15))]
    bad = tmp_path / "bad.csv"
    _write(bad, ["reading_id,date_time,load_type,day_of_week", "1,2023-06-03 09:15,Other_Load,Other"])
    with pytest.raises(Exception):
        energy.extract(spark, str(bad), str(tmp_path / "out_bad"))


def test_port_extract_reads_only_prefixed_files_at_the_top(spark, tmp_path):
    # The port calls below are made up for the test.
    root = tmp_path / "landing"
    (root / "port_activity_old").mkdir(parents=True)
    header = "call_id,call_date,portname,tonnage"
    _write(root / "port_activity_20240101.csv", [header, "1,2024-01-01,PORT_1,2.5", "1,2024-01-01,PORT_1,2.5",
                                                  "2,2024-01-01,PORT_2,1.0"])
    _write(root / "port_activity_20240102.csv", [header, "3,2024-01-02,PORT_5,4.0"])
    _write(root / "archive_port_activity.csv", [header, "9,2024-01-01,PORT_1,9.0"])
    _write(root / "port_activity_old" / "port_activity_20240101.csv", [header, "8,2024-01-01,PORT_1,8.0"])
    out = ports.extract(spark, str(root), "port_activity", ["PORT_1", "PORT_5"], "t_staging", "t_target",
                        str(tmp_path / "tables"))
    assert sorted(r.call_id for r in out.collect()) == [1, 1, 3]
    assert spark.table("t_staging").count() == 4


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from tidewater import cli
    assert "shop_category_payments" in cli.jobs() and "staff_upsert_batches" in cli.jobs() and "shop_also_bought" in cli.jobs()
    out = str(tmp_path / "out")
    assert cli.main(["retail_top_items", sf001, out, "--param", "k=3"]) == 0
    assert spark.read.parquet(out).count() == 3


def test_command_line_lists_jobs_and_refuses_bad_input(spark, sf001, tmp_path, capsys):
    from tidewater import cli
    assert cli.main(["--list"]) == 0
    listed = dict(line.split("\t", 1) for line in capsys.readouterr().out.strip().splitlines())
    assert all(listed.values()) and "staff_top_paid" in listed
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", sf001, str(tmp_path / "x")])
    out = str(tmp_path / "taken")
    assert cli.main(["retail_payment_mix", sf001, out]) == 0
    with pytest.raises(Exception):
        cli.main(["retail_payment_mix", sf001, out])
    n = spark.read.parquet(out).count()
    assert cli.main(["retail_payment_mix", sf001, out, "--mode", "append"]) == 0
    assert spark.read.parquet(out).count() == 2 * n
