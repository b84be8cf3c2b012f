"""Model tests for holdout accuracy, data leakage and row coverage on edge-case inputs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from offblock.models import (
    cause_suggestion,
    delay_risk,
    knock_on,
    segments,
    suspects,
    workload,
)
from offblock.operators.legs import to_legs
from offblock.operators.legs_sql import seconds_between, build_statement
from offblock.operators.rotations import rotations
from tests.builders import NOON, arrival, departure, make_df, minutes, movements, values
from tests.compare import assert_matches_sql, run_sql

TIMED_ROTATIONS_SQL = "rotations WHERE sta IS NOT NULL AND ata IS NOT NULL AND std IS NOT NULL AND atd IS NOT NULL"
CODED_DELAYS_SQL = "flown LEFT JOIN delay_codes ON code = code_1 WHERE dly_real > 0"


def query_rows(query, data_dir):
    return list(zip(*run_sql(build_statement(query), data_dir).to_pydict().values()))


def make_rotations_df(spark, *legs):
    return rotations(to_legs(movements(spark, *legs)))


def test_risk_model_scores_every_holdout_rotation(spark, any_dir):
    scored_df = delay_risk.long_delay_risk_model(spark, any_dir)
    expected_sql = f"SELECT id, carrier, std, dly_wo_hndlg >= 60 AS label FROM {TIMED_ROTATIONS_SQL} AND year(std) >= 2024"
    assert_matches_sql(scored_df.drop("risk"), build_statement(expected_sql), any_dir)
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))


def test_risk_model_outperforms_base_rate_on_holdout(spark, sample_dir):
    label, risk = map(
        np.array,
        zip(
            *values(
                delay_risk.long_delay_risk_model(spark, sample_dir), "label", "risk"
            )
        ),
    )
    [(base_rate,)] = query_rows(
        f"SELECT avg((dly_wo_hndlg >= 60)::INT) FROM {TIMED_ROTATIONS_SQL} AND year(std) < 2024",
        sample_dir,
    )
    assert (risk[label][:, None] > risk[~label]).mean() >= 0.78
    assert ((risk - label) ** 2).mean() < 0.8 * ((base_rate - label) ** 2).mean()


def test_risk_features_do_not_leak_departure_outcome(spark):
    legs = (
        arrival("a"),
        departure("a"),
        arrival("b"),
        departure("b", late=300, atot="9:00", dly_1="93", dly_1_t="300"),
    )
    examples_df = delay_risk.build_risk_examples(make_rotations_df(spark, *legs))
    assert values(examples_df, "label") == [False, True]
    assert examples_df.drop("id", "label").distinct().count() == 1


def test_every_holdout_delay_is_assigned_a_cause_group_seen_in_training(spark, any_dir):
    suggestions_df = cause_suggestion.delay_cause_suggestion(spark, any_dir)
    expected_sql = f"SELECT id, cause_group AS recorded_group FROM {CODED_DELAYS_SQL} AND year(std) >= 2024"
    assert_matches_sql(
        suggestions_df.drop("suggested_group"), build_statement(expected_sql), any_dir
    )
    train_groups = {
        group
        for group, in query_rows(
            f"SELECT cause_group FROM {CODED_DELAYS_SQL} AND year(std) < 2024", any_dir
        )
    } - {None}
    assert set(values(suggestions_df, "suggested_group")) <= train_groups


def test_cause_suggestions_outperform_majority_class_on_holdout(spark, sample_dir):
    train_rows = query_rows(
        f"SELECT cause_group FROM {CODED_DELAYS_SQL} AND year(std) < 2024", sample_dir
    )
    group_counts = Counter(group for group, in train_rows if group)
    labeled_df = cause_suggestion.delay_cause_suggestion(spark, sample_dir).dropna()
    recorded, suggested = map(
        np.array, zip(*values(labeled_df, "recorded_group", "suggested_group"))
    )
    assert (recorded == suggested).mean() >= (
        recorded == max(group_counts, key=group_counts.get)
    ).mean() + 0.1


def test_regression_matches_least_squares(spark, any_dir):
    samples = defaultdict(list)
    query = f"""SELECT carrier, coalesce(dly_real, 0), 1, coalesce(dly_in, 0), {seconds_between('sta', 'std')} / 60
        FROM {TIMED_ROTATIONS_SQL} AND carrier IS NOT NULL"""
    for carrier, *observation in query_rows(query, any_dir):
        if all(0 <= value <= 1440 for value in observation):
            samples[carrier].append(observation)
    actual = {
        row.carrier: list(row[1:])
        for row in knock_on.knock_on_regression(spark, any_dir).collect()
    }
    assert actual.keys() == samples.keys()
    for carrier, sample in samples.items():
        y = np.array(sample)[:, 0]
        x = np.array(sample)[:, 1:]
        coefs, _, rank, _ = np.linalg.lstsq(x, y)
        if len(y) >= 30 and rank == 3:
            assert actual[carrier] == pytest.approx(
                [len(y), *coefs, np.sqrt(((y - x @ coefs) ** 2).mean())], rel=1e-9
            )
        else:
            assert actual[carrier] == [len(y), None, None, None, None]


def test_regression_returns_null_for_rank_deficient_features(spark):
    ground_time_fns = {
        "CONSTANT": lambda n: 61,
        "IN STEP": lambda n: 7 * n + 13,
        "FREE": lambda n: 60 + n % 7,
    }
    legs = []
    for carrier, ground_time_fn in ground_time_fns.items():
        for n in range(1, 41):
            id = f"{carrier} {n}"
            legs += [
                arrival(id, at=NOON - minutes(ground_time_fn(n)), late=n),
                departure(id, iata=carrier, late=2 * n),
            ]
    slopes = dict(
        values(
            knock_on.fit_per_carrier(make_rotations_df(spark, *legs)),
            "carrier",
            "inbound_slope",
        )
    )
    assert slopes == {"CONSTANT": None, "IN STEP": None, "FREE": pytest.approx(2)}


def test_flight_profiles_match_sql_and_clusters_have_low_variance(spark, any_dir):
    clustered_df = segments.flight_delay_clusters(spark, any_dir)
    expected_sql = """
        SELECT carrier, flt_n, count(*) AS departures, avg((late > 15)::INT) AS late_share,
            avg((late > 60)::INT) AS severe_share, avg((dly_wo_hndlg < late)::INT) AS handling_share
        FROM (SELECT *, coalesce(dly_real, 0) AS late FROM flown WHERE carrier || flt_n IS NOT NULL)
        GROUP BY ALL HAVING count(*) >= 4"""
    assert_matches_sql(
        clustered_df.drop("cluster"), build_statement(expected_sql), any_dir
    )

    results = np.array(
        values(clustered_df, "late_share", "severe_share", "handling_share", "cluster")
    ).reshape(-1, 4)
    points = results[:, :3]
    labels = results[:, 3].astype(int)
    assert set(labels) <= {0, 1, 2, 3}
    if len(points) >= 100:
        distances = np.array(
            [
                ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(4)
            ]
        )
        assert (distances.argmin(axis=0) == labels).mean() >= 0.99
        assert (
            distances[labels, range(len(points))].sum()
            <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("expected", [[0], [0, 0, 0], [0, 1], [0, 0, 1, 2]])
def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark, expected):
    points = [(cluster / 4, 0.0, 0.0) for cluster in expected]
    profiles_df = make_df(
        spark, points, "late_share double, severe_share double, handling_share double"
    )
    assert values(segments.with_clusters(profiles_df), "late_share", "cluster") == [
        (k / 4, k) for k in expected
    ]


def test_forecast_covers_four_weeks_for_each_known_station(spark, any_dir):
    forecast_df = workload.station_workload_forecast(spark, any_dir)
    expected_sql = """
        WITH daily AS (SELECT station, std::DATE AS day, count(*) AS n FROM current_departures GROUP BY ALL),
        grid AS (SELECT DISTINCT station, unnest(range(28))::INT AS ahead FROM daily WHERE day < '2024-04-01')
        SELECT grid.station, DATE '2024-04-01' + ahead AS flight_date, coalesce(a.n, 0) AS actual,
            coalesce(b.n, 0) AS baseline
        FROM grid LEFT JOIN daily a ON a.station = grid.station AND a.day = DATE '2024-04-01' + ahead
        LEFT JOIN daily b ON b.station = grid.station AND b.day = DATE '2024-03-25' + ahead % 7
        WHERE grid.station IS NOT NULL"""
    assert_matches_sql(
        forecast_df.drop("forecast"), build_statement(expected_sql), any_dir
    )
    assert all(0 <= value < np.inf for value in values(forecast_df, "forecast"))


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    rows = values(
        workload.station_workload_forecast(spark, sample_dir),
        "actual",
        "baseline",
        "forecast",
    )
    actual, baseline, forecast = np.array(rows).T
    assert ((forecast - actual) ** 2).sum() < 0.8 * ((baseline - actual) ** 2).sum()


def test_forecast_matches_constant_history_without_leaking_future_data(spark):
    days = [
        datetime(2024, 4, 1) + timedelta(days=offset)
        for offset in [*range(-70, 0)] * 3 + [0] * 50
    ]
    departures_df = make_df(
        spark, [("XXX", day) for day in days], "station string, std timestamp_ntz"
    )
    assert values(
        workload.forecast_departures(departures_df), "forecast"
    ) == pytest.approx([3] * 28)


def test_outlier_dates_do_not_bias_high_volume_station_forecast(spark):
    counts = np.random.default_rng(0).poisson(2000, (3, 69 * 7))
    daily_rows = [
        (str(station), day - 65 * 7, int(count))
        for (station, day), count in np.ndenumerate(counts)
    ]
    outlier_rows = [
        (station, day, 1) for station in "012" for day in (-3650, -800, -700, -600)
    ]

    def run_forecast(rows):
        std_expr = "TIMESTAMP_NTZ '2024-04-01 12:00:00' + make_dt_interval(day) AS std"
        daily_df = make_df(spark, rows, "station string, day int, count int")
        forecast_df = workload.forecast_departures(
            daily_df.selectExpr("station", std_expr, "explode(sequence(1, count))")
        )
        return np.array(values(forecast_df, "actual", "baseline", "forecast")).T

    actual, baseline, forecast = run_forecast(daily_rows + outlier_rows)
    assert forecast == pytest.approx(run_forecast(daily_rows)[2], rel=1e-4)
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_injected_entry_errors_have_highest_anomaly_scores(spark):
    # Synthetic data entry errors: a weight in kilograms, a wrong month and a take-off before the off-block time.
    entry_errors = {
        "0": {"mtow": "78000"},
        "1": {"atd": "10/04/2024 12:05"},
        "2": {"atot": "11:20"},
    }
    legs = []
    for n in range(600):
        valid_fields = {
            "late": n % 40,
            "atot": f"{NOON + minutes(n % 40 + 12 + n % 5):%H:%M}",
        }
        legs += [
            arrival(str(n), late=n % 25 - 10),
            departure(str(n), **valid_fields | entry_errors.get(str(n), {})),
        ]
    scored_rows = (
        suspects.score_rotations(make_rotations_df(spark, *legs))
        .orderBy("score", ascending=False)
        .collect()
    )
    assert (
        {row.id for row in scored_rows[:3]}
        == {row.id for row in scored_rows if row.suspect}
        == entry_errors.keys()
    )
    assert {row.id: row.oddest_measure for row in scored_rows}["0"] == "mtow"


def test_every_rotation_has_an_anomaly_score(spark, any_dir):
    scored_df = (
        suspects.suspect_record_scores(spark, any_dir)
        .filter("score >= 0")
        .select("id", "carrier")
    )
    assert_matches_sql(
        scored_df, build_statement("SELECT id, carrier FROM rotations"), any_dir
    )
