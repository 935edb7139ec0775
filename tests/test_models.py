"""Test the models on holdout periods, against simple baselines, and on edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.shop import UNKNOWN
from tests.support import row_multiset, connect_duckdb, values
from tillbook.models import queries
from tillbook.models.abuse import abuse_scores
from tillbook.models.demand import demand_forecast
from tillbook.models.purchase_costs import cost_estimates
from tillbook.models.return_risk import return_risk
from tillbook.models.segments import segment_customers
from tillbook.sources.tables import Sources
from tillbook.sql_twins import build_reference_sql


def exact(folder, sql):
    connection = connect_duckdb(folder)
    connection.sql(f"CREATE VIEW sold_lines AS {build_reference_sql('sold_lines')}")
    return connection.sql(sql).fetchall()


def test_return_risk_outputs_probabilities_and_actual_labels(spark, either_folder):
    outcomes = exact(
        either_folder,
        """SELECT customer_order_id, EXISTS (
               FROM customer_order back
               WHERE back.return_order_ind = 'Y'
                 AND back.parent_customer_order_id = sale.customer_order_id
                 AND back.invoice_date::DATE - sale.invoice_date::DATE BETWEEN 0 AND 30)
           FROM customer_order sale
           WHERE return_order_ind = 'N' AND strftime(invoice_date, '%Y-%m') = '2025-05'""",
    )
    scores = values(queries.return_risk_scores(spark, either_folder))
    assert sorted(row[:2] for row in scores) == sorted(outcomes)
    assert all(0 <= risk <= 1 for _, _, risk in scores)


def test_return_risk_ranks_holdout_sales_without_data_leakage(spark, extract):
    sources = Sources.from_folder(spark, extract)
    holdout_period = (date(2025, 5, 1), date(2025, 5, 31))
    _, returned, risk = map(
        np.array, zip(*sorted(values(return_risk(sources, *holdout_period))))
    )
    concordance = np.sign(risk[returned][:, None] - risk[~returned])
    assert (concordance.mean() + 1) / 2 >= 0.58
    assert risk.mean() == pytest.approx(returned.mean(), abs=0.05)

    masked_orders_df = sources["customer_order"].filter(
        "return_order_ind = 'N' OR month(invoice_date) < 5"
    )
    masked_scores = sorted(
        values(
            return_risk(
                sources.replacing(customer_order=masked_orders_df), *holdout_period
            )
        )
    )
    assert [row[2] for row in masked_scores] == pytest.approx(risk)


def test_forecast_covers_four_weeks_for_each_previously_sold_part(spark, either_folder):
    weekly_demand = compute_weekly_demand(either_folder)
    start = date(2025, 6, 2)
    weeks = [start + timedelta(weeks=offset) for offset in range(4)]
    known_parts = {part for part, week in weekly_demand if week < start}
    forecasts = values(queries.part_demand_forecast(spark, either_folder))
    expected = [
        (part, week, weekly_demand[part, week])
        for part in known_parts
        for week in weeks
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected)
    assert all(0 <= row[3] < np.inf for row in forecasts)


def compute_weekly_demand(folder):
    rows = exact(
        folder,
        """SELECT part_id, date_trunc('week', invoice_date)::DATE, sum(quantity)
           FROM sold_lines WHERE quantity > 0 AND invoice_date IS NOT NULL GROUP BY ALL""",
    )
    return Counter({(part, week): units for part, week, units in rows})


def test_forecast_beats_naive_last_week_baseline(spark, extract):
    weekly_demand = compute_weekly_demand(extract)
    forecasts = values(queries.part_demand_forecast(spark, extract))
    model_error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - weekly_demand[part, date(2025, 5, 26)])
        for part, _, actual, _ in forecasts
    )
    assert model_error <= 0.9 * baseline_error


def test_forecast_predicts_constant_demand_without_data_leakage(shop):
    start = datetime(2025, 6, 2)
    for lag in range(1, 6):
        shop.line(shop.sale(invoice_date=start - timedelta(weeks=lag)), quantity=3)
    shop.line(shop.sale(invoice_date=start), quantity=500)
    forecasts = values(demand_forecast(shop.sources(), start.date()), "forecast_units")
    assert forecasts == pytest.approx([3] * 4)


def test_every_unbilled_purchase_gets_an_estimate(spark, either_folder):
    expected = exact(
        either_folder,
        """SELECT so_special_order_id, if(lpo_price > 0, lpo_price, buy_price) AS fallback,
                  sum(part_price * shipped_qty) / sum(shipped_qty)
           FROM special_order JOIN order_detail USING (customer_order_detail_id)
           LEFT JOIN (FROM po_invoice_detail
                      WHERE shipped_qty > 0 AND part_price > 0 AND posted_date IS NOT NULL)
               USING (po_id, po_ven_part_id)
           WHERE fallback > 0 AND po_id + po_ven_part_id IS NOT NULL
           GROUP BY ALL
           HAVING count(*) FILTER (posted_date < '2025-06-01') = 0""",
    )
    estimates = sorted(values(queries.purchase_cost_estimates(spark, either_folder)))
    actual = np.array([row[:3] for row in estimates], dtype=float)
    np.testing.assert_allclose(
        actual, np.array(sorted(expected), dtype=float), rtol=1e-12
    )
    assert all(0 < row[3] < np.inf for row in estimates)


def test_cost_estimates_beat_fallback_without_data_leakage(spark, extract):
    sources = Sources.from_folder(spark, extract)
    cutoff = date(2025, 6, 1)
    original_rows = sorted(values(cost_estimates(sources, cutoff)))
    _, fallback, actual, estimate = np.array(
        [row for row in original_rows if row[2] is not None]
    ).T
    assert np.mean(abs(estimate / actual - 1)) <= 0.7 * np.mean(
        abs(fallback / actual - 1)
    )

    perturbed_price = expr("part_price * if(posted_date >= '2025-06-01', 9, 1)")
    invoices_df = sources["po_invoice_detail"].withColumn("part_price", perturbed_price)
    perturbed_rows = sorted(
        values(cost_estimates(sources.replacing(po_invoice_detail=invoices_df), cutoff))
    )
    assert [row[3] for row in perturbed_rows] == pytest.approx(
        [row[3] for row in original_rows]
    )


def test_cost_estimates_learn_vendor_markup_and_ignore_outliers(shop):
    for vendor, prices in {1: [6.0] * 40 + [600.0], 2: [18.0] * 30 + [0.18]}.items():
        for invoices in [*([(2, price)] for price in prices), []]:
            order = shop.special_sale("P")
            shop.purchase(order, shop.line(order), *invoices, vendor_id=vendor)
    estimates = values(
        cost_estimates(shop.sources(), date(2025, 6, 1)), "estimated_price"
    )
    assert sorted(estimates) == pytest.approx([6, 18], rel=0.05)


def test_segments_have_correct_rfm_metrics_and_compact_clusters(spark, extract):
    expected_rfm = exact(
        extract,
        """SELECT customer_id, DATE '2025-07-01' - max(invoice_date)::DATE, count(*),
                  coalesce(sum(total_price::DECIMAL(18, 2)), 0)
           FROM customer_order
           WHERE return_order_ind = 'N' AND customer_id IS NOT NULL AND invoice_date < '2025-07-01'
           GROUP BY ALL""",
    )
    actual = sorted(values(queries.customer_segments(spark, extract)))
    assert [row[:4] for row in actual] == sorted(expected_rfm)

    features = np.log1p(np.array([row[1:4] for row in actual], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_customers_with_identical_features_share_a_segment(shop):
    for customer in (1, 2, None):
        shop.sale(customer_id=customer, total_price=-5.0)
    shop.sale(customer_id=3, invoice_date=None)
    segments_df = segment_customers(shop.sources()["customer_order"], date(2025, 7, 1))
    assert row_multiset(segments_df, "customer_id", "segment") == {(1, 0): 1, (2, 0): 1}


def purchases(folder):
    """Split each customer's parts into training (first bought before June) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, part, is_train in exact(
        folder,
        """SELECT customer_id, part_id, min(invoice_date) < '2025-06-01' FROM sold_lines
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL""",
    ):
        (train if is_train else holdout)[customer].add(part)
    return dict(train), dict(holdout)


def get_validated_suggestions(spark, folder):
    """Return recommended parts per customer, asserting they are new and fill every rank."""
    train, _ = purchases(folder)
    all_parts = set().union(*train.values())
    recommendations = {customer: [] for customer in train}
    for customer, rank, part in sorted(
        values(queries.part_recommendations(spark, folder))
    ):
        recommendations[customer].append(part)
        assert rank == len(recommendations[customer])
    for customer, parts in recommendations.items():
        candidates = all_parts - train[customer]
        assert (
            len(parts)
            == len(candidates.intersection(parts))
            == min(10, len(candidates))
        )
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, extract):
    train, holdout = purchases(extract)
    buyer_counts = Counter(part for parts in train.values() for part in parts)
    popular_parts = sorted(buyer_counts, key=lambda part: (-buyer_counts[part], part))
    best_sellers = {
        customer: [part for part in popular_parts if part not in purchased][:10]
        for customer, purchased in train.items()
    }

    def recall(recommendations):
        returning_customers = holdout.keys() & train.keys()
        return np.mean(
            [
                len(holdout[c] & {*recommendations[c]}) / len(holdout[c])
                for c in returning_customers
            ]
        )

    assert recall(get_validated_suggestions(spark, extract)) > recall(best_sellers)


def test_recommends_all_unpurchased_parts_when_few_remain(spark, shop, tmp_path):
    shop.tables["part_stock"] = [(n, n, None, 1, 1.0) for n in range(40)]
    for customer, purchased_count in enumerate([40, 37, 30, 29, 1]):
        order = shop.sale(customer_id=customer)
        for stock_id in range(purchased_count):
            shop.line(order, stock_id)
    shop.line(shop.sale(customer_id=None))
    shop.line(shop.sale(customer_id=9, invoice_date=None))
    recommendations = get_validated_suggestions(spark, shop.write(tmp_path))
    assert [len(recommendations[customer]) for customer in range(5)] == [
        0,
        3,
        10,
        10,
        10,
    ]


def test_co_purchased_parts_in_large_baskets_rank_above_best_sellers(
    spark, shop, tmp_path
):
    shop.tables["part_stock"] = [(n, n, None, 1, 1.0) for n in range(80)]
    baskets = [range(30), *[range(40)] * 3, *[range(40, 80)] * 6]
    for customer, basket in enumerate(baskets):
        order = shop.sale(customer_id=customer)
        for stock_id in basket:
            shop.line(order, stock_id)
    assert sorted(get_validated_suggestions(spark, shop.write(tmp_path))[0]) == list(
        range(30, 40)
    )


def test_abuse_scores_account_for_sample_size(shop):
    for customer in range(10, 30):
        for _ in range(8):
            sale = shop.sale(customer_id=customer)
            shop.line(sale)
        shop.return_of(sale, customer_id=customer)
    for _ in range(8):
        shop.return_of(UNKNOWN, customer_id=1, location_id=2)
        shop.line(shop.sale(customer_id=2), updated_sale_price=9.0)
    shop.return_of(shop.sale(customer_id=3), customer_id=3)
    shop.sale(customer_id=None, location_id=None)

    scores_df = abuse_scores(shop.sources())
    ranked = sorted(
        values(scores_df, "subject", "place", "subject_id", "main_signal", "score")
    )
    assert {row[2:4] for row in ranked[:2]} == {(1, "returns"), (2, "price_cuts")}
    assert ranked[2][2:4] == (3, "returns")
    assert ranked[2][4] < ranked[1][4] / 10
    assert {row[3:] for row in ranked[3:-2]} == {(None, 0.0)}
    assert [row[:3] for row in ranked[-2:]] == [("store", 1, 2), ("store", 2, 1)]
