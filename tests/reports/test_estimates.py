"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import pytest

from guildhall.definitions import expand_includes
from guildhall.reports import estimates
from tests.support.results import collect_by_key, create_raw_database


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def run_reference_query(source_dir, sql):
    return create_raw_database(source_dir).sql(expand_includes(sql)).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_rolling_active_users(spark, source_dir):
    usernames_by_day = dict(
        run_reference_query(
            source_dir,
            """SELECT CAST(ts AS DATE), list(username) FROM {{device_login_events}}
               WHERE username IS NOT NULL AND ts IS NOT NULL GROUP BY ALL""",
        )
    )

    def approx_user_count(end_date, window_days):
        window_dates = (
            end_date - timedelta(days=offset) for offset in range(window_days)
        )
        return approx_count(
            len(
                {name for day in window_dates for name in usernames_by_day.get(day, ())}
            )
        )

    result = estimates.approx_rolling_active_users(spark, source_dir)
    assert collect_by_key(
        result, "login_date", "login_rows", "daily_users", "monthly_users"
    ) == {
        day: (len(names), approx_user_count(day, 1), approx_user_count(day, 30))
        for day, names in usernames_by_day.items()
    }


def test_hourly_rate_quantiles(spark, source_dir):
    groups = run_reference_query(
        source_dir,
        """SELECT group_uid, contractor_tier, list(hourly_rate ORDER BY hourly_rate)
           FROM {{offer_amounts}} JOIN offers USING (instance_id)
           JOIN openings ON uid = job_posting_uid
           WHERE hourly_rate IS NOT NULL GROUP BY ALL""",
    )
    rates_by_group = {(category, tier): rates for category, tier, rates in groups}
    result = estimates.approx_hourly_rate_quantiles(spark, source_dir).collect()
    assert len(result) == len(rates_by_group)
    for row in result:
        rates = rates_by_group[row.group_uid, row.contractor_tier]
        assert row.offer_count == len(rates)
        assert row.p25 <= row.p50 <= row.p90
        for name, quantile in estimates.RATE_QUANTILES.items():
            ranks = range(
                bisect_left(rates, row[name]) + 1, bisect_right(rates, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * len(rates)) for rank in ranks)
                <= len(rates) / 100 + 1
            )


def test_quantiles_preserve_rates_exceeding_double_precision(spark, raw):
    rates = {
        "plain": "9999999999999.99",
        "long": "400000000000000001.01",
        None: "-" + "9" * 36,
    }
    terms_template = '{"hourlyTerms": {"rate": {"amount": "%s"}}}'
    source = raw(
        openings=[dict(uid=uid, group_uid=group) for uid, group in enumerate(rates)],
        offers=[
            dict(
                instance_id=uid, job_posting_uid=uid, offer_terms=terms_template % rate
            )
            for uid, rate in enumerate(rates.values())
        ],
    )
    medians = collect_by_key(
        estimates.approx_hourly_rate_quantiles(spark, source), "group_uid", "p50"
    )
    assert medians == {group: Decimal(rate) for group, rate in rates.items()}


def test_heavy_accounts(spark, source_dir):
    exact_counts = run_reference_query(
        source_dir,
        """SELECT src, user_id, count(*), sum(count(*)) OVER (PARTITION BY src)
           FROM account_events WHERE user_id IS NOT NULL GROUP BY src, user_id""",
    )
    result = estimates.approx_heavy_accounts(spark, source_dir)
    heavy_hitters = {row[:2]: row[2:] for row in result.collect()}
    for source, user_id, row_count, total in exact_counts:
        if reported := heavy_hitters.pop((source, user_id), None):
            assert row_count >= total / 200
            assert reported == (pytest.approx(row_count, abs=total / 200), total)
        else:
            assert row_count < total / 100
    assert heavy_hitters == {}


def test_column_profile(spark, source_dir):
    result = estimates.approx_column_profile(spark, source_dir).collect()
    assert len(result) == 12
    for table, column, *metrics in result:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        [(row_count, non_null_count, distinct_count)] = run_reference_query(
            source_dir, sql
        )
        assert metrics == [
            row_count,
            row_count - non_null_count,
            approx_count(distinct_count),
        ]
