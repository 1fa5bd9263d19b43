import uuid

import pytest

from shelftrace import cli
from shelftrace.sources.tables import read_table
from tests import example


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(command.split())


def test_load_creates_versions_and_retire_removes_old_ones(
    spark, run, small_data, target, capsys
):
    for as_of in ("2024-04-20", "2024-04-30", "2024-04-30"):
        run(f"load {small_data} {target} --as-of {as_of}")
    run(f"retire {target} --keep 1")
    assert capsys.readouterr().out.split() == ["1", "2", "2"]
    assert not read_table(spark, target, "sales_rank", version=2).isEmpty()
    with pytest.raises(LookupError):
        read_table(spark, target, "sales_rank", version=1)


def test_fetch_requires_access_key(run, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        run("fetch setup landing --endpoint https://example.com")


def test_lists_queries_and_writes_query_output(spark, run, small_data, target, capsys):
    run("list")
    assert (
        "weekly_price_bars: Weekly open, high, low and close" in capsys.readouterr().out
    )
    run(f"query panel_days {small_data} --as-of 2024-02-01 --output {target}")
    assert (
        str(spark.read.parquet(target).agg({"date": "max"}).first()[0]) == "2024-02-01"
    )
