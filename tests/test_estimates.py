"""Validate sketch-based estimates and stratified sampling against exact results."""

import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import desc

from tests.support import row_multiset, connect_duckdb, values
from tillbook.analytics import parts, queries, stores
from tillbook.audits.queries import report_audit_sample
from tillbook.audits.sample import draw_stratified_sample
from tillbook.sql_twins import build_reference_sql


def exact(folder, sql):
    connection = connect_duckdb(folder)
    connection.sql(f"CREATE VIEW facts AS {build_reference_sql('report_line_facts')}")
    return connection.sql(sql).fetchall()


def test_active_customers_are_close_to_the_exact_counts(spark, either_folder):
    exact_rows = exact(
        either_folder,
        """SELECT location_id, invoice_date::DATE, count(*), list(DISTINCT customer_id)
           FROM customer_order
           WHERE return_order_ind = 'N' AND location_id + customer_id IS NOT NULL
             AND invoice_date IS NOT NULL
           GROUP BY ALL""",
    )
    daily_customers = defaultdict(dict)
    for store, day, _, customers in exact_rows:
        daily_customers[store][day.toordinal()] = customers
    actual = values(queries.approx_active_customers(spark, either_folder))
    assert sorted(row[:3] for row in actual) == sorted(row[:3] for row in exact_rows)
    for store, day, _, estimate in actual:
        window_customers = (
            daily_customers[store].get(day.toordinal() - lag, ()) for lag in range(28)
        )
        assert estimate == pytest.approx(
            len(set().union(*window_customers)), rel=0.05, abs=2
        )


def test_active_customers_stay_accurate_beyond_sketch_capacity(spark):
    orders_df = spark.range(300_000).selectExpr(
        "'N' AS return_order_ind",
        "1 AS location_id",
        "id % 200000 AS customer_id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id / 100000)) AS invoice_date",
    )
    actual = sorted(
        values(stores.active_customers(orders_df), "invoice_day", "active_customers")
    )
    assert [count for _, count in actual] == pytest.approx(
        [100_000, 200_000, 200_000], rel=0.03
    )


def test_margin_quantile_rank_error_is_within_half_a_percent(spark, either_folder):
    exact_rows = exact(
        either_folder,
        """SELECT location_code, sourcing, list_sort(list((revenue - cost)::DOUBLE / revenue))
           FROM facts WHERE NOT is_return AND revenue > 0 AND cost IS NOT NULL GROUP BY ALL""",
    )
    groups = {(store, sourcing): rates for store, sourcing, rates in exact_rows}
    actual = values(queries.approx_margin_quantiles(spark, either_folder))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(groups[key])) for key in groups
    )
    for store, sourcing, n, *quantiles in actual:
        for probability, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * n))
            max_rank = min(n, math.ceil((probability + 0.005) * n) + 1)
            rates = groups[store, sourcing]
            assert rates[min_rank - 1] - 1e-9 <= value <= rates[max_rank - 1] + 1e-9


def assert_fast_movers(actual, exact_counts):
    store_totals = Counter()
    for (store, _), line_count in exact_counts.items():
        store_totals[store] += line_count
    actual_by_key = {(store, stock): rest for store, stock, *rest in actual}
    assert len(actual_by_key) == len(actual)
    assert {
        key
        for key, line_count in exact_counts.items()
        if line_count >= 0.002 * store_totals[key[0]]
    } <= set(actual_by_key)
    for key, (store_lines, estimate) in actual_by_key.items():
        assert store_lines == store_totals[key[0]]
        assert exact_counts[key] >= 0.001 * store_lines
        assert abs(estimate - exact_counts[key]) <= 0.001 * store_lines


def test_fast_movers_stay_within_error_bounds(spark, either_folder):
    exact_rows = exact(
        either_folder,
        """SELECT location_id, location_part_stock_id
           FROM order_detail JOIN customer_order USING (customer_order_id)
           WHERE location_id + location_part_stock_id IS NOT NULL""",
    )
    assert_fast_movers(
        values(queries.approx_fast_movers(spark, either_folder)), Counter(exact_rows)
    )


def test_fast_movers_stay_within_error_bounds_beyond_sketch_capacity(spark):
    orders_df = spark.range(1).selectExpr(
        "id AS customer_order_id", "id AS location_id"
    )
    lines_df = spark.range(400_000, numPartitions=4).selectExpr(
        "0L AS customer_order_id",
        "CASE WHEN id % 500 < 20 THEN id % 500 WHEN id % 1100 < 90 THEN 1000 + id % 1100"
        " ELSE 10000 + id END AS location_part_stock_id",
    )
    assert_fast_movers(
        values(parts.estimate_fast_movers(orders_df, lines_df)), row_multiset(lines_df)
    )


def test_sample_draws_quota_of_source_lines_from_each_stratum(spark, either_folder):
    facts = exact(
        either_folder,
        """SELECT customer_order_detail_id, location_code, sourcing, is_return, revenue, cost,
                  count(*) OVER (PARTITION BY location_code, sourcing, is_return)
           FROM facts""",
    )
    sampled_rows = values(report_audit_sample(spark, either_folder))
    assert Counter(sampled_rows) <= Counter(facts)
    quotas = {row[1:4]: math.ceil(row[-1] / 100) for row in facts}
    assert Counter(row[1:4] for row in sampled_rows) == quotas


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order(spark):
    facts_df = spark.range(200_001).selectExpr(
        "id AS customer_order_detail_id",
        "string(NULL) AS location_code",
        "'stock' AS sourcing",
        "false AS is_return",
        "1.0 AS revenue",
        "1.0 AS cost",
    )

    def draw_sample(df, seed):
        return set(
            values(draw_stratified_sample(df, seed=seed), "customer_order_detail_id")
        )

    sampled_ids = draw_sample(facts_df, 0)
    assert len(sampled_ids) == 2001
    assert median(sampled_ids) == pytest.approx(100_000, rel=0.1)
    assert (
        draw_sample(facts_df.orderBy(desc("customer_order_detail_id")), 0)
        == sampled_ids
    )
    assert len(draw_sample(facts_df, 1) & sampled_ids) < 100
