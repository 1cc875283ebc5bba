"""The report on the system total against a plain computation from its hours."""

import pandas as pd
import pytest

from voltframe.plans import hourly, system_report


def test_findings_equal_a_plain_computation(spark, small_dir):
    rows = {(r["section"], r["label"]): r for r in system_report.system_load_report(spark, small_dir).collect()}
    assert set(rows) == set(system_report.FINDINGS) and len(rows) == 24
    hours = hourly.interval_load_repair(spark, small_dir).filter("meter_id = 2000000000001").toPandas()
    days = hours.groupby(hours["hour_start"].dt.normalize())["load_mw"].agg(["sum", "count"])
    y = days[days["count"] >= 24]["sum"]
    value = {k: r["value"] for k, r in rows.items()}
    assert value["series", "Days"] == len(y) and value["series", "Mean"] == pytest.approx(y.mean())
    assert value["series", "Highest day"] == pytest.approx(y.max())
    assert pd.Timestamp(rows["series", "Lowest day"]["date"]) == y.idxmin()
    assert value["weekday", "Sunday"] == pytest.approx(y[y.index.dayofweek == 6].mean())
    assert value["season", "Winter"] == pytest.approx(y[y.index.month.isin([12, 1, 2])].mean())
    assert value["day type", "Weekday"] == pytest.approx(y[y.index.dayofweek < 5].mean())
    assert 0 < value["mape", "Linear"] < value["mape", "Weekly naive"] < 100
    assert 5 <= value["temperature", "Balance point"] <= 24.5 and abs(value["temperature", "Correlation"]) <= 1


def test_an_empty_series_has_all_findings_without_values(spark, small_dir):
    days = system_report.system_days(spark, small_dir).filter("date is null")
    rows = system_report.load_findings(days.checkpoint()).collect()
    assert len(rows) == 24 and {r["value"] for r in rows} == {None, 0.0}
