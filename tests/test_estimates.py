"""Test approximate aggregations against exact results, and models against held-out data."""

from datetime import date
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from settlebook.models import (
    anomalies,
    costs,
    demand,
    features,
    fees,
    refunds,
    segments,
)
from settlebook.operators.postings import classify
from settlebook.queries import analyses, predictions, sql
from settlebook.queries.inputs import QueryInputs
from settlebook.queries.predictions import FORECAST_MONTH, TRAINING_CUTOFF
from settlebook.queries.registry import get_all_queries
from tests.awkward import write_tables
from tests.builders import (
    make_cost_sheet_df,
    ledger,
    make_ledger_rows,
    make_posting,
    make_sheet_rows,
    make_simple_lookups,
)
from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows

POSTINGS_SUBQUERY = f"({sql.load_definition('mapped_postings')})"


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return QueryInputs(spark, sample_dir)


@pytest.fixture(scope="module")
def categories(inputs):
    return features.product_categories(inputs.landed_costs, inputs.fallback_costs)


def run_duckdb_query(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def to_pandas(df):
    return df.toArrow().to_pandas()


class TestSketches:
    def test_distinct_counts_are_within_five_percent(self, spark, data_dir):
        expected = run_duckdb_query(
            data_dir,
            f"""SELECT coalesce(country, 'all'), coalesce(month_key, 'all'),
                       count(*), count(DISTINCT order_id), count(DISTINCT sku)
                FROM {POSTINGS_SUBQUERY} WHERE is_sale GROUP BY ROLLUP (country, month_key) ORDER BY 1, 2""",
        )
        for actual_row, expected_row in zip(
            collect_sorted_rows(analyses.approx_distinct_orders(spark, data_dir)),
            expected,
            strict=True,
        ):
            assert actual_row[:3] == expected_row[:3]
            assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)

    def test_quantiles_are_observed_values_within_half_percent_rank_error(
        self, spark, data_dir
    ):
        expected = run_duckdb_query(
            data_dir,
            f"""SELECT country, month_key, list(value) FROM (
                    SELECT country, month_key, order_id, sum(amount) AS value
                    FROM {POSTINGS_SUBQUERY} WHERE is_sale AND order_id IS NOT NULL GROUP BY ALL)
                GROUP BY ALL ORDER BY 1, 2""",
        )
        actual = collect_sorted_rows(
            analyses.approx_order_value_quantiles(spark, data_dir)
        )
        for (*group, p50, p90, p99), (country, month, values) in zip(
            actual, expected, strict=True
        ):
            assert group == [country, month, len(values)]
            for quantile, estimate in [(0.5, p50), (0.9, p90), (0.99, p99)]:
                assert estimate in values
                assert sum(value < estimate for value in values) <= (
                    quantile + 0.005
                ) * len(values)
                assert sum(value <= estimate for value in values) >= (
                    quantile - 0.005
                ) * len(values)

    def test_finds_all_frequent_skus_with_counts_within_tolerance(
        self, spark, data_dir
    ):
        expected = run_duckdb_query(
            data_dir,
            f"""SELECT country, sku, count(*), sum(count(*)) OVER (PARTITION BY country)
                FROM {POSTINGS_SUBQUERY} WHERE is_sale AND sku IS NOT NULL GROUP BY country, sku""",
        )
        actual = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(
                analyses.approx_frequent_skus(spark, data_dir)
            )
        }
        for country, sku, sku_count, country_count in expected:
            if (country, sku) in actual:
                assert sku_count >= 0.004 * country_count
                assert actual.pop((country, sku)) == (
                    pytest.approx(sku_count, abs=0.001 * country_count),
                    country_count,
                )
            else:
                assert sku_count < 0.005 * country_count
        assert not actual


class TestAccuracy:
    def test_refunded_purchases_are_ranked_as_riskier(self, spark, large_sample_dir):
        scored = to_pandas(predictions.refund_risk(spark, large_sample_dir))
        assert scored.risk.between(0, 1).all()
        matured = scored[scored.sale_day < date(2025, 3, 1)]
        num_positives = matured.refunded.sum()
        num_negatives = (~matured.refunded).sum()
        rank_sum = matured.risk.rank()[matured.refunded].sum()
        roc_auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
            num_positives * num_negatives
        )
        assert roc_auc >= 0.68
        assert matured.risk.mean() == pytest.approx(matured.refunded.mean(), rel=0.2)

    def test_forecast_beats_naive_and_zero_baselines(self, spark, large_sample_dir):
        forecast = to_pandas(predictions.sku_demand_forecast(spark, large_sample_dir))
        estimates = (forecast.forecast_units, forecast.previous_units, 0)
        model_error, naive_error, zero_error = (
            (estimate - forecast.actual_units).abs().sum() for estimate in estimates
        )
        assert (forecast.forecast_units >= 0).all()
        assert model_error < 0.8 * min(naive_error, zero_error)

    def test_expected_fees_beat_flat_rate_baseline(self, spark, large_sample_dir):
        items = to_pandas(
            predictions.expected_item_fees(spark, large_sample_dir)
        ).astype({"sales": float, "fees": float})
        flat_rate_fees = items.sales * items.fees.sum() / items.sales.sum()
        assert (items.expected_fees - items.fees).abs().sum() <= 0.3 * (
            flat_rate_fees - items.fees
        ).abs().sum()

    def test_held_out_costs_are_estimated_within_fifteen_percent(
        self, spark, large_sample_dir
    ):
        products = to_pandas(predictions.missing_cost_estimate(spark, large_sample_dir))
        held_out = products[products.subset == "test"]
        assert (products.estimated_cost > 0).all()
        assert (
            held_out.estimated_cost / held_out.known_cost.astype(float) - 1
        ).abs().median() <= 0.15

    def test_clusters_are_compact_and_converged(self, spark, sample_dir):
        listings = to_pandas(predictions.sku_segments(spark, sample_dir))
        points = listings[list(segments.FEATURES)]
        points = (points - points.mean()) / points.std(ddof=0)
        centroids = points.groupby(listings.segment).mean()
        squared_distances = (
            (points.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (squared_distances.argmin(axis=1) == listings.segment).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(points)), listings.segment].sum()
            <= 0.5 * (points.to_numpy() ** 2).sum()
        )

    def test_refund_spike_ranks_first_only_when_anomalous_for_store(self, spark):
        def make_settlement(store_code, settlement_id, refund_amount):
            common_fields = {
                "store_code": store_code,
                "settlement_id": settlement_id,
                "day": f"2024-{settlement_id}-15",
            }
            return [
                make_posting(amount="1000", **common_fields),
                make_posting(
                    amount=str(-refund_amount),
                    transaction_type="Refund",
                    **common_fields,
                ),
            ]

        low_refund_rows = [
            row
            for n in range(1, 11)
            for row in make_settlement("calm", n, 600 if n == 8 else 50 + n)
        ]
        high_refund_rows = [
            row
            for n in range(1, 11)
            for row in make_settlement("used to refunds", n, 700 + n)
        ]
        postings = classify(
            ledger(
                spark,
                *low_refund_rows,
                *high_refund_rows,
                *make_settlement("new", 1, 900),
            )
        )
        ranked = (
            anomalies.rank_settlement_anomalies(postings)
            .orderBy("review_rank")
            .collect()
        )

        assert [row.review_rank for row in ranked] == list(range(1, 22))
        assert (ranked[0].store_code, ranked[0].settlement_id) == ("calm", 8)
        assert ranked[0].score > 10 * ranked[1].score
        assert (
            [row.store_code for row in ranked if row.score is None]
            == [ranked[-1].store_code]
            == ["new"]
        )

    def test_units_are_counted_once_for_item_spanning_cutoff_with_duplicate_line(
        self, spark
    ):
        def make_sale(order_id, day):
            return [
                make_posting(day=day, order_id=order_id),
                make_posting("Handling:ItemFees", "-3", day, order_id=order_id),
            ]

        early_shipping = make_posting(
            "Shipping:ItemPrice", day="2024-12-31", order_id="late"
        )
        duplicate_row = make_posting(
            day="2025-01-02", order_id="late", units=2, line_no=99
        )
        ledger_df = ledger(
            spark,
            *make_sale("a", "2024-06-01"),
            *make_sale("b", "2024-06-01"),
            early_shipping,
            duplicate_row,
            duplicate_row,
        )
        cost_sheet_df = make_cost_sheet_df(spark, ("MA", "1"))
        listings = features.build_listings(
            make_simple_lookups(spark).sku_map,
            features.product_categories(cost_sheet_df, cost_sheet_df),
        )
        assert collect_sorted_rows(
            fees.expected_fees(classify(ledger_df), listings, TRAINING_CUTOFF),
            "expected_fees",
        ) == [(6,)]

    def test_anomaly_score_uses_full_store_history(self, spark):
        refund_rows = [
            make_posting(amount="-600", transaction_type="Refund", settlement_id=n)
            for n in range(60, 100)
        ]
        postings = classify(
            ledger(
                spark,
                *(make_posting(amount="1000", settlement_id=n) for n in range(100)),
                *refund_rows,
            )
        )
        outliers_df = anomalies.rank_settlement_anomalies(postings).where("score > 1")
        assert collect_sorted_rows(outliers_df, "settlement_id") == [
            (settlement_id,) for settlement_id in range(60, 100)
        ]


class TestNoLeaks:
    """Check for data leakage: changing future or held-out data must not affect predictions."""

    @staticmethod
    def assert_same(column, left_df, right_df):
        left_values, right_values = (
            np.sort(to_pandas(df.select(column))[column]) for df in (left_df, right_df)
        )
        assert len(left_values) > 0
        np.testing.assert_allclose(left_values, right_values, rtol=1e-6)

    def test_refund_risk_ignores_refunds_after_cutoff(self, inputs, categories):
        listings = features.build_listings(inputs.sku_map, categories)
        filtered_df = inputs.postings.where(
            (col("posting_day") < TRAINING_CUTOFF)
            | (col("transaction_type") == "Order")
        )
        self.assert_same(
            "risk",
            *(
                refunds.refund_risk(df, listings, TRAINING_CUTOFF)
                for df in (inputs.postings, filtered_df)
            ),
        )

    def test_expected_fees_ignore_fees_after_cutoff(self, inputs, categories):
        listings = features.build_listings(inputs.sku_map, categories)
        filtered_df = inputs.postings.where(
            (col("posting_day") < TRAINING_CUTOFF)
            | ~col("amount_type").eqNullSafe("ItemFees")
        )
        self.assert_same(
            "expected_fees",
            *(
                fees.expected_fees(df, listings, TRAINING_CUTOFF)
                for df in (inputs.postings, filtered_df)
            ),
        )

    def test_forecast_ignores_target_month(self, inputs):
        filtered_df = inputs.postings.where(col("posting_day") < FORECAST_MONTH)
        forecasts = (
            demand.forecast_demand(df, inputs.sku_map, FORECAST_MONTH)
            for df in (inputs.postings, filtered_df)
        )
        self.assert_same("forecast_units", *forecasts)

    def test_cost_estimates_ignore_held_out_costs(self, inputs, categories):
        masked_costs_df = inputs.costs.withColumn(
            "product_cost",
            when(col("row_seq") % 5 == 0, D(999)).otherwise(col("product_cost")),
        )
        estimates = (
            costs.estimate_costs(inputs.postings, inputs.sku_map, costs_df, categories)
            for costs_df in (inputs.costs, masked_costs_df)
        )
        self.assert_same("estimated_cost", *estimates)


@pytest.mark.parametrize(
    ("name", "learned", "known"),
    [
        ("refund_risk", "risk", "recent_purchases"),
        ("sku_demand_forecast", "forecast_units", "recent_units"),
        ("expected_item_fees", "expected_fees", "recent_item_fees"),
        ("missing_cost_estimate", "estimated_cost", "known_costs"),
        ("sku_segments", "segment", "listing_shares"),
    ],
)
def test_model_scores_expected_rows_on_edge_case_data(
    spark, awkward_dir, name, learned, known
):
    scored_df = get_all_queries()[name](spark, awkward_dir)
    assert_matches_sql(scored_df.drop(learned), sql.load_definition(known), awkward_dir)
    assert np.isfinite(to_pandas(scored_df.select(learned))[learned]).all()


@pytest.mark.parametrize(
    "amounts", [["10"], ["10", "10", "10"], ["10", "99"], ["10", "10", "20", "99"]]
)
def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark, amounts):
    ledger_df = ledger(
        spark,
        *(make_posting(amount=amount, sku=f"S{i}") for i, amount in enumerate(amounts)),
    )
    assignments = set(
        collect_sorted_rows(
            segments.sku_segments(classify(ledger_df)), "segment", "log_sales"
        )
    )
    assert len(assignments) == len(dict(assignments)) == len(set(amounts))


@pytest.mark.parametrize(
    "name",
    [
        "refund_risk",
        "sku_demand_forecast",
        "expected_item_fees",
        "missing_cost_estimate",
    ],
)
def test_model_handles_single_training_example(spark, tmp_path, name):
    cost_rows = make_sheet_rows(["sku", "unit_cost"], [("MA", "2")])
    tables = {
        "settlement_ledger": make_ledger_rows(
            make_posting(day="2024-02-01"),
            make_posting(day="2025-02-01", order_id="O2"),
        ),
        "sku_mapping": make_sheet_rows(["channel_sku", "sku_backup"], [("A", "MA")]),
        "landed_costs": cost_rows,
        "fallback_costs": cost_rows,
    }
    ((*_, prediction),) = get_all_queries()[name](
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert 0 <= prediction < np.inf


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if not sql.has_definition(name)]
)
def test_empty_tables_return_empty_result(spark, empty_dir, name):
    assert get_all_queries()[name](spark, empty_dir).collect() == []
