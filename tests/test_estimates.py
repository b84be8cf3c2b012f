"""Tests comparing approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from offblock.operators.legs import get_flown_departures, read_legs
from offblock.operators.legs_sql import clean_text, build_statement
from offblock.plans.estimates import (
    approx_delay_quantiles,
    approx_distinct_traffic,
    audit_sample,
    draw_stratified_sample,
)
from tests.compare import run_sql


def query_by_key_pair(query, data_dir):
    return {
        row[:2]: row[2:]
        for row in zip(*run_sql(build_statement(query), data_dir).to_pydict().values())
    }


def test_approx_quantiles_are_observed_delays_within_rank_tolerance(spark, any_dir):
    exact = query_by_key_pair(
        """SELECT carrier, month_start, list(dly_real ORDER BY dly_real) FROM legs
        WHERE ad = 'D' AND dly_real IS NOT NULL AND carrier IS NOT NULL GROUP BY carrier, ROLLUP (month_start)""",
        any_dir,
    )
    estimates = approx_delay_quantiles(spark, any_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        (delays,) = exact[row.carrier, row.month_start]
        assert row.delayed == len(delays)
        rank_tolerance = 0.001 * len(delays) + 1
        for probability, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert value in delays
            assert (
                min_rank - rank_tolerance
                <= probability * len(delays)
                <= max_rank + rank_tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    exact = query_by_key_pair(
        f"""SELECT station, month_start, count(*), count(DISTINCT id), count(DISTINCT {clean_text('reg')}) FROM legs
        WHERE std IS NOT NULL AND station IS NOT NULL GROUP BY station, ROLLUP (month_start)""",
        any_dir,
    )
    estimates = approx_distinct_traffic(spark, any_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        leg_count, *distinct_counts = exact[row.station, row.month_start]
        assert row.legs == leg_count
        assert [row.rotations, row.aircraft] == pytest.approx(distinct_counts, rel=0.05)


def test_audit_sample_covers_all_strata_and_is_weighted_and_unbiased(spark, any_dir):
    population = query_by_key_pair(
        """SELECT carrier, month_start, list(id ORDER BY std, id) FROM flown
        WHERE carrier IS NOT NULL AND dly_wo_hndlg >= 60 GROUP BY ALL""",
        any_dir,
    )
    samples, relative_ranks = defaultdict(list), []
    for row in audit_sample(spark, any_dir).collect():
        (stratum_ids,) = population[row.carrier, row.month_start]
        assert (row.population, row.weight) == (
            len(stratum_ids),
            len(stratum_ids) / min(len(stratum_ids), 5),
        )
        samples[row.carrier, row.month_start].append(row.id)
        relative_ranks.append((stratum_ids.index(row.id) + 0.5) / len(stratum_ids))
    assert all(
        len(set(samples[key])) == len(samples[key]) == min(len(ids), 5)
        for key, (ids,) in population.items()
    )
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= math.sqrt(
        len(relative_ranks)
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    flown_df = get_flown_departures(read_legs(spark, awkward_dir))
    baseline_sample = sorted(draw_stratified_sample(flown_df).collect())
    assert (
        sorted(draw_stratified_sample(flown_df.repartition(5)).collect())
        == baseline_sample
    )
    assert sorted(draw_stratified_sample(flown_df, seed=1).collect()) != baseline_sample
