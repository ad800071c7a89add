"""Every query that SQL can state matches its DuckDB reference SQL."""

from __future__ import annotations

import pytest

import oracle


@pytest.mark.parametrize("name", oracle.sql_names())
def test_query_matches_reference_sql_on_dirty_tables(spark, odd, name):
    diff = oracle.compare(oracle.query_function(name)(spark, odd), odd, name)
    assert diff is None, diff


def test_volatility_screen_without_volume_threshold(spark, odd):
    from ticktide.plans import reports
    sql = (oracle.SQL_DIR / "volatility_screen.sql").read_text()
    sql = sql.replace("avg_24hr_High_Volume > 5000", "avg_24hr_High_Volume > 0")
    df = reports.volatility_screen(spark, odd, min_high_volume=0)
    assert df.count() > 0
    diff = oracle.compare(df, odd, "volatility_screen", sql)
    assert diff is None, diff
