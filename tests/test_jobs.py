"""Job-level checks on the small data folders: SQL comparisons and laws."""

import pytest
from voltframe.plans import (
    daily, forecasting, ingest, merged, modelling, temperature,
)


def test_time_split_and_sequences_counts(spark, small_dir):
    p = modelling.prepare(spark, small_dir)
    seq = modelling.ft.sequence_samples(p.rows, p.features)
    per_split = {(r["meter_id"], r["split"]): r["count"]
                 for r in p.rows.groupBy("meter_id", "split").count().collect()}
    seq_split = {(r["meter_id"], r["split"]): r["count"]
                 for r in seq.groupBy("meter_id", "split").count().collect()}
    for key, n in per_split.items():
        assert seq_split.get(key, 0) == max(n - 28, 0)
    x = seq.first()["x"]
    assert len(x) == 28 and len(x[0]) == len(p.features) == 46


def test_recursive_first_day_equals_onestep_and_linear(spark, small_dir):
    out = forecasting.recursive_linear_forecast(spark, small_dir).toPandas()
    lin = forecasting.linear_forecast_fleet(spark, small_dir).toPandas()
    if out.empty:
        pytest.skip("no meter has 30 test rows at this size")
    first = out.sort_values("date").groupby("meter_id").head(1)
    assert (abs(first["onestep_pred"] - first["recursive_pred"]) < 1e-6).all()
    joined = out.merge(lin[["meter_id", "date", "pred", "prev"]], on=["meter_id", "date"])
    assert len(joined) > 0
    # One-step forecasts add the change to the previous merged day's load; the
    # hold-out table uses the previous feature row.  They agree up to that offset.
    m = merged.merged_daily_dataset(spark, small_dir).select("meter_id", "date", "electricity_total").toPandas()
    m = m.sort_values(["meter_id", "date"])
    m["merged_prev"] = m.groupby("meter_id")["electricity_total"].shift(1)
    joined = joined.merge(m[["meter_id", "date", "merged_prev"]], on=["meter_id", "date"])
    offset = joined["merged_prev"] - joined["prev"]
    scale = joined["truth"].abs().max()
    assert (abs(joined["onestep_pred"] - joined["pred"] - offset) < 1e-6 * scale).all()


def test_odd_tables_run(spark, data_root):
    odd = f"{data_root}/odd"
    assert daily.daily_load(spark, odd).count() > 0
    assert ingest.legacy_export_parse(spark, odd).count() > 0
    assert ingest.weather_payload_ingest(spark, odd).count() > 0
    assert merged.merged_daily_dataset(spark, odd).count() > 0


def test_approx_quantiles_within_rank_error(spark, small_dir):
    import numpy as np
    out = ingest.approx_load_quantiles(spark, small_dir).toPandas()
    cur = daily.current_readings(spark, small_dir).select("meter_id", "load_mw").toPandas().dropna()
    for meter, g in cur.groupby("meter_id"):
        values = np.sort(g["load_mw"].to_numpy())
        n = len(values)
        for _, row in out[out["meter_id"] == meter].iterrows():
            p = row["p"]
            lo = max(int(np.floor((p - 0.01) * n)), 1)
            hi = min(int(np.ceil((p + 0.01) * n)), n)
            ranks = np.flatnonzero(values == row["value"]) + 1
            assert len(ranks) > 0 and ranks.min() <= hi and ranks.max() >= lo, (meter, p)


def test_stages_are_built_again_when_a_file_lands_in_a_subfolder(spark, tmp_path):
    from voltframe.plans.storage import stage_table

    def stage():
        return stage_table(spark, "landed", str(tmp_path), ["feed"], lambda: spark.read.parquet(feed)).count()

    feed = f"{tmp_path}/feed.parquet"
    spark.range(3).coalesce(1).write.parquet(f"{feed}/day=1")
    assert stage() == 3 and stage() == 3
    spark.range(2).coalesce(1).write.mode("append").parquet(f"{feed}/day=1")
    assert stage() == 5


def test_explained_parts_add_up_to_the_forecast(spark, small_dir):
    preds = forecasting.linear_forecast_fleet(spark, small_dir).toPandas().set_index(["meter_id", "date"])["pred"]
    parts = forecasting.forecast_explanation(spark, small_dir).toPandas()
    change = modelling.split_features(spark, small_dir).filter("split = 'train'").groupBy("meter_id").avg("target_diff")
    change = change.toPandas().set_index("meter_id")["avg(target_diff)"]
    assert set(parts["category"]) == {"history", "weather", "calendar_flag", "season", "periodic", "time_id"}
    days = parts.groupby(["meter_id", "date"]).agg({"contribution": "sum", "prev": "first", "category": "size"})
    assert len(days) == len(preds) and (days["category"] == 6).all()
    total = days["prev"] + days["contribution"] + change.reindex(days.index.get_level_values(0)).to_numpy()
    assert total.to_numpy() == pytest.approx(preds.reindex(days.index).to_numpy(), rel=1e-7)


def test_stations_matched_by_load(spark, small_dir):
    rows = {r["meter_id"]: r for r in temperature.weather_station_match(spark, small_dir).collect()}
    assert rows
    for row in rows.values():
        assert row["assigned_r2"] is None or row["best_r2"] >= row["assigned_r2"] - 1e-12
        assert (row["status"] == "missing") == (row["assigned_station_id"] is None)
