"""Ride times, misfits, forecasts and drift against plain pandas versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tripstack import schema as S
from tripstack.operators.zones import MEASURES, UNKNOWN_ZONES, zone_travel_times
from tripstack.plans import jobs

TIMES = [name for name, kind in S.TRIP_COLUMN_TYPES if kind == "timestamp_ntz"]


@pytest.fixture(params=["sf0.001", "odd"])
def data(request, data_root):
    return str(data_root / request.param)


@pytest.fixture()
def trips(data):
    df = pd.read_parquet(f"{data}/trip_records.parquet")
    df["month"] = df[S.SOURCE_FILE].str[15:22]
    return df.sort_values("month", kind="stable").reset_index(drop=True)


def known(df):
    return df[~df.PULocationID.isin(UNKNOWN_ZONES) & ~df.DOLocationID.isin(UNKNOWN_ZONES)]


def test_misfits(spark, data, trips):
    want = {}
    for name in MEASURES:
        rows = known(trips).dropna(subset=[name])
        groups = rows.groupby(["PULocationID", "DOLocationID"])[name]
        typical, n = groups.transform("median"), groups.transform("size")
        apart = (rows[name] - typical).abs()
        spread = apart.groupby([rows.PULocationID, rows.DOLocationID]).transform("median")
        for i in rows.index[(n >= 20) & (apart > 10 * spread + 1e-6)]:
            want[i, name] = (rows[name][i], pytest.approx(typical[i]), n[i])
    got = {(r.trip_id, r.column_name): (r.value, r.typical_value, r.n_values) for r in jobs.misfit_trips(spark, data).collect()}
    assert got == want


def test_ride_times_through_chains(spark, data, trips):
    rides = known(trips)
    rides = rides.assign(s=(rides.dropoff_datetime - rides.pickup_datetime).dt.total_seconds())
    direct = rides[(rides.s > 0) & (rides.PULocationID != rides.DOLocationID)].groupby(["PULocationID", "DOLocationID"]).s.agg(["median", "size"])
    best = np.full((266, 266), np.inf)
    for (a, b), row in direct.iterrows():
        best[a, b] = row["median"]
    for k in range(266):
        best = np.minimum(best, best[:, k : k + 1] + best[k])
    want = {(a, b): (0, pytest.approx(best[a, b])) for a, b in np.argwhere(np.isfinite(best)) if a != b}
    want |= {pair: (row["size"], pytest.approx(row["median"])) for pair, row in direct.iterrows()}
    got = {(r.from_zone, r.to_zone): (r.n_trips, r.ride_seconds) for r in jobs.zone_travel_times(spark, data).collect()}
    assert got == want


def test_a_long_chain_of_zones(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(i, i + 1, start, start + dt.timedelta(seconds=1.5)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {(r.from_zone, r.to_zone): r.ride_seconds for r in zone_travel_times(df).collect()}
    assert got == {(a, b): 1.5 * (b - a) for a in range(1, 60) for b in range(a + 1, 61)}


def test_forecast_covers_every_hour_and_beats_the_hourly_average(spark, data, trips):
    got = jobs.pickup_forecast(spark, data).toPandas()
    learned = trips[trips.month < "2025-06"]
    assert len(got) == learned.PULocationID.nunique() * 30 * 24 and got.hour_start.nunique() == 720
    assert got.forecast.notna().all() and (got.forecast >= 0).all()
    june = trips[(trips.pickup_datetime >= "2025-06-01") & (trips.pickup_datetime < "2025-07-01")]
    june = june[june.PULocationID.isin(learned.PULocationID)].groupby(["PULocationID", june.pickup_datetime.dt.floor("h")]).size()
    assert dict(june) == {(r.zone_id, r.hour_start): r.n_pickups for r in got.itertuples() if r.n_pickups}
    days = sum(pd.Period(m).days_in_month for m in learned.month.unique())
    average = learned.groupby(["PULocationID", learned.pickup_datetime.dt.hour]).size() / days
    plain = [average.get((z, h.hour), 0.0) for z, h in zip(got.zone_id, got.hour_start)]
    assert ((got.forecast - got.n_pickups) ** 2).sum() <= 1.01 * ((np.array(plain) - got.n_pickups) ** 2).sum()


def test_drift_between_months(spark, data, trips):
    months, want = sorted(trips.month.unique()), {}
    for name in S.TRIP_COLUMNS:
        text = trips[name].dtype == object or name in ("PULocationID", "DOLocationID")
        values = trips[name] - trips[name].dt.floor("D") if name in TIMES else trips[name]
        parts = {m: values[trips.month == m] for m in months}
        for before, month in zip(months, months[1:]):
            a, b = parts[before].dropna(), parts[month].dropna()
            shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0.0).sort_index()
            moved = shares.iloc[:, 0] - shares.iloc[:, 1]
            distance = None if a.empty or b.empty else pytest.approx(moved.abs().sum() / 2 if text else moved.cumsum().abs().max(), abs=1e-9)
            missing = [pytest.approx(parts[m].isna().mean()) for m in (month, before)]
            want[month, name] = (before, *missing, distance)
    rows = jobs.month_drift_report(spark, data).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
