"""Tests comparing the airport graph jobs with in-memory reference implementations."""

from collections import Counter
from itertools import count

import numpy as np
import pytest

from offblock.operators.legs_sql import build_statement
from offblock.plans.network import (
    DISRUPTION_START,
    airport_delay_rank,
    disruption_reach,
)
from tests.builders import minutes
from tests.compare import run_sql


def query_flights(data_dir):
    query = "SELECT origin, dest, atd, coalesce(dly_real > 15, false) FROM flown WHERE origin || dest IS NOT NULL"
    return list(zip(*run_sql(build_statement(query), data_dir).to_pydict().values()))


def test_airport_scores_match_exact_page_rank(spark, any_dir):
    late_routes = [
        (origin, dest)
        for origin, dest, _, is_late in query_flights(any_dir)
        if is_late and origin != dest
    ]
    airports = {
        airport: index
        for index, airport in enumerate(
            {airport for route in late_routes for airport in route}
        )
    }
    late_counts = np.zeros((len(airports),) * 2)
    for origin, dest in late_routes:
        late_counts[airports[origin], airports[dest]] += 1
    weights = np.where(late_counts.sum(axis=0) == 0, 1, late_counts)
    exact = np.linalg.solve(
        np.eye(len(airports)) - 0.85 * weights / weights.sum(axis=0),
        np.ones(len(airports)),
    )

    actual = {
        row.airport: tuple(row[1:])
        for row in airport_delay_rank(spark, any_dir).collect()
    }
    assert actual == {
        airport: pytest.approx(
            (
                late_counts[index].sum(),
                late_counts[:, index].sum(),
                exact[index] / exact.sum(),
            ),
            abs=1e-10,
        )
        for airport, index in airports.items()
    }


def test_disruption_reach_matches_iterative_edge_relaxation(spark, any_dir):
    flights = query_flights(any_dir)
    departure_counts = Counter(origin for origin, *_ in flights)
    source = min(
        departure_counts,
        key=lambda airport: (-departure_counts[airport], airport),
        default=None,
    )
    ready_times = {source: DISRUPTION_START}
    min_hops = {}
    for hops in count(1):
        prev_ready_times = dict(ready_times)
        for origin, dest, atd, is_late in flights:
            if (
                is_late
                and dest != source
                and origin in prev_ready_times
                and atd >= prev_ready_times[origin]
            ):
                ready_times[dest] = min(
                    ready_times.get(dest, atd + minutes(60)), atd + minutes(60)
                )
                min_hops.setdefault(dest, hops)
        if ready_times == prev_ready_times:
            break
    expected = [
        (airport, ready_times[airport] - minutes(60), hops)
        for airport, hops in min_hops.items()
    ]
    assert sorted(map(tuple, disruption_reach(spark, any_dir).collect())) == sorted(
        expected
    )
