"""Test models for held-out accuracy, data leakage and edge cases."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import codes
from tallyhouse.models import (
    anomalies,
    cash_demand,
    churn,
    loans,
    purposes,
    recommendations,
    segments,
)
from tallyhouse.sources.parquet import read_tables, table_path
from tests.support import assert_same_rows, fetch_sql_rows, collect_tuples

LOAN_INPUTS = ("loans", "transactions", "accounts", "districts")
CLIENT_INPUTS = ("clients", "dispositions", "cards", "loans", "orders", "transactions")
UNIQUE_LOANS_SQL = """
    (SELECT * FROM (SELECT DISTINCT * FROM bank_loans) WHERE loan_id IS NOT NULL
     QUALIFY count(*) OVER (PARTITION BY loan_id) = 1)
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def scores_by_key(df) -> dict:
    return {row[0]: row[-1] for row in collect_tuples(df)}


def test_default_model_meets_min_auc_on_held_out_loans(spark, large_book):
    scored_pdf = (
        loans.loan_default_model(spark, large_book)
        .where("held_out")
        .dropna()
        .toPandas()
    )
    assert area_under_roc(scored_pdf.bad, scored_pdf.probability) >= 0.68


def test_amount_model_beats_mean_baseline_on_held_out_loans(spark, large_book):
    scored_pdf = (
        loans.loan_amount_model(spark, large_book).where("amount > 0").toPandas()
    )
    test_pdf = scored_pdf[scored_pdf.held_out]
    baseline_mae = (
        (test_pdf.amount - scored_pdf[~scored_pdf.held_out].amount.mean()).abs().mean()
    )
    assert (
        test_pdf.amount - test_pdf.estimated_amount
    ).abs().mean() <= 0.7 * baseline_mae


def test_loan_models_score_every_unambiguous_loan_in_messy_data(spark, messy_book):
    scored_df = loans.loan_default_model(spark, messy_book)
    expected_sql = f"""
        SELECT loan_id, loan_id % 5 = 0,
               CASE WHEN status IN ('B', 'D') THEN true WHEN status IN ('A', 'C') THEN false END
        FROM {UNIQUE_LOANS_SQL} JOIN calendar USING (date)
    """
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(valid_df, fetch_sql_rows(messy_book, expected_sql))

    estimates_df = loans.loan_amount_model(spark, messy_book)
    expected_sql = f"SELECT loan_id, loan_id % 5 = 0, amount FROM {UNIQUE_LOANS_SQL}"
    valid_df = estimates_df.where("estimated_amount BETWEEN 1 AND 1e6").drop(
        "estimated_amount"
    )
    assert_same_rows(valid_df, fetch_sql_rows(messy_book, expected_sql))


@pytest.mark.parametrize(
    ("model", "hidden"),
    [
        (loans.default_probabilities, {"status": "D"}),
        (loans.amount_estimates, {"status": "D", "amount": 1e6, "payments": 1.0}),
    ],
)
def test_loan_models_have_no_label_or_temporal_leakage(
    spark, sample_book, model, hidden
):
    loans_df, transactions_df, *dimension_dfs = read_tables(
        spark, sample_book, *LOAN_INPUTS
    )
    before = scores_by_key(model(loans_df, transactions_df, *dimension_dfs))

    is_held_out = F.col("loan_id") % 5 == 0
    perturbed_df = loans_df.withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in hidden.items()
        }
    )
    loans_by_account = loans_df.where("date LIKE '20__-__-__'").groupBy("account_id")
    outliers_df = loans_by_account.agg(
        F.max("date").alias("date"), F.lit(-1e6).alias("balance")
    )
    extended_df = transactions_df.unionByName(outliers_df, allowMissingColumns=True)
    after = scores_by_key(model(perturbed_df, extended_df, *dimension_dfs))
    assert {key: after[key] for key in before} == pytest.approx(before, rel=1e-6)


def test_churn_model_meets_min_auc_on_held_out_accounts(spark, large_book):
    scored_pdf = (
        churn.account_churn_model(spark, large_book).where("held_out").toPandas()
    )
    assert area_under_roc(scored_pdf.churned, scored_pdf.probability) >= 0.8


def test_churn_model_labels_accounts_in_messy_data(spark, messy_book):
    expected_sql = """
        SELECT account_id, account_id % 5 = 0,
               NOT bool_or(day BETWEEN '2023-10-01' AND '2023-12-31')
        FROM cleaned GROUP BY account_id HAVING bool_or(day BETWEEN '2023-07-01' AND '2023-09-30')
    """
    scored_df = churn.account_churn_model(spark, messy_book).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df.drop("probability"), fetch_sql_rows(messy_book, expected_sql)
    )


def test_churn_model_has_no_temporal_leakage_from_held_out_accounts(spark, sample_book):
    transactions_df, accounts_df = read_tables(
        spark, sample_book, "transactions", "accounts"
    )
    truncated_df = transactions_df.where("account_id % 5 <> 0 OR date < '2023-10-01'")
    before = scores_by_key(churn.predict_churn(transactions_df, accounts_df))
    assert scores_by_key(
        churn.predict_churn(truncated_df, accounts_df)
    ) == pytest.approx(before)


def test_segmentation_converges_to_compact_clusters(spark, large_book):
    usage_sql = """
        SELECT account_id, count(*), count(*) FILTER (operation = 'CASH'),
               count(*) FILTER (operation = 'CARD'), count(*) FILTER (operation = 'ORDER'),
               greatest(avg(balance), 0)
        FROM cleaned GROUP BY account_id ORDER BY account_id
    """
    usage_stats = np.array(fetch_sql_rows(large_book, usage_sql))
    actual = np.array(
        sorted(collect_tuples(segments.account_segments(spark, large_book)))
    )
    assert (actual[:, :2] == usage_stats[:, :2]).all()

    features, labels = np.log1p(usage_stats[:, 1:]), actual[:, 2]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_segmentation_handles_fewer_accounts_than_clusters(table):
    accounts_df = table(
        "accounts", {"account_id": 1}, {"account_id": 1}, {"account_id": 2}
    )
    transactions = [
        {"account_id": 1, "balance": float("nan")},
        {"account_id": 2},
        {"account_id": 3},
    ]
    result_df = segments.cluster_accounts_by_usage(
        table("transactions", *transactions), accounts_df
    )
    assert_same_rows(result_df, [(1, 1, 0), (2, 1, 0)])


def test_purpose_model_meets_min_accuracy_on_held_out_accounts(spark, large_book):
    debits_df = (
        purposes.impute_payment_purpose(spark, large_book).where("held_out").dropna()
    )
    is_correct = F.col("known_purpose") == F.col("predicted_purpose")
    assert debits_df.agg(F.avg(is_correct.cast("int"))).first()[0] >= 0.7


@pytest.mark.usefixtures("as_if_huge")
def test_purpose_model_classifies_every_debit_without_label_leakage(spark, messy_book):
    transactions_df, accounts_df = read_tables(
        spark, messy_book, "transactions", "accounts"
    )
    predictions_df = purposes.predict_purposes(transactions_df, accounts_df).drop(
        "known_purpose"
    )
    valid_df = predictions_df.where(
        F.col("predicted_purpose").isin(*codes.SPENDING_PURPOSES)
    )
    expected_sql = "SELECT account_id, trans_id, account_id % 5 = 0 FROM cleaned WHERE type = 'DEBIT'"
    assert_same_rows(
        valid_df.drop("predicted_purpose"), fetch_sql_rows(messy_book, expected_sql)
    )

    relabelled_df = transactions_df.withColumn(
        "k_symbol", F.expr("if(account_id % 5 = 0, 'FEE', k_symbol)")
    )
    rescored_df = purposes.predict_purposes(relabelled_df, accounts_df).drop(
        "known_purpose"
    )
    assert_same_rows(rescored_df, collect_tuples(predictions_df))


def test_cash_forecast_beats_seasonal_naive_baseline(spark, large_book):
    last_week_sql = """
        SELECT branch, isodow(day), sum(amount) FROM cleaned
        WHERE type = 'DEBIT' AND operation = 'CASH' AND day BETWEEN '2023-10-25' AND '2023-10-31'
        GROUP BY ALL
    """
    last_week_totals = {
        (branch, weekday): total
        for branch, weekday, total in fetch_sql_rows(large_book, last_week_sql)
    }
    daily_pdf = cash_demand.cash_demand_forecast(spark, large_book).toPandas()
    baseline = [
        last_week_totals.get((row.branch, row.forecast_day.isoweekday())) or 0
        for row in daily_pdf.itertuples()
    ]
    assert daily_pdf.forecast.sum() == pytest.approx(daily_pdf.actual.sum(), rel=0.25)
    assert np.linalg.norm(
        daily_pdf.forecast - daily_pdf.actual
    ) <= 0.9 * np.linalg.norm(baseline - daily_pdf.actual)


def test_cash_forecast_fits_constant_demand_without_temporal_leakage(table):
    def make_withdrawal(day, amount, branch="B1"):
        defaults = {"account_id": 1, "type": "DEBIT", "operation": "CASH"}
        return defaults | {"date": str(day), "amount": amount, "branch": branch}

    start = cash_demand.FORECAST_START
    history = [
        make_withdrawal(start - timedelta(days=lag), 100.0) for lag in range(1, 90)
    ]
    edge_cases = [
        make_withdrawal(start, 1e6),
        make_withdrawal(start, 5.0, "opens late"),
        make_withdrawal("2023-10-01", -5.0, "only refunds"),
        make_withdrawal("?", 1e6),
    ]
    tables = table("transactions", *history, *edge_cases), table(
        "accounts", {"account_id": 1}
    )
    assert_same_rows(
        cash_demand.forecast_withdrawals(*tables, days=2),
        [
            ("B1", start, 1e6, 100.0),
            ("B1", date(2023, 11, 2), 0.0, 100.0),
            ("only refunds", start, 0.0, 0.0),
            ("only refunds", date(2023, 11, 2), 0.0, 0.0),
        ],
    )


def test_injected_anomalies_rank_highest_with_expected_reason(table):
    rng = random.Random(1)

    def make_transaction(trans_id, **overrides):
        monday = date(2023, 1, 2) + timedelta(weeks=rng.randrange(50))
        defaults = {
            "account_id": 1,
            "type": "DEBIT",
            "branch": "B1",
            "bank": "AB",
            "account": 7,
        }
        row_fields = {
            "trans_id": trans_id,
            "date": str(monday),
            "amount": rng.uniform(40, 60),
        }
        return defaults | row_fields | overrides

    injected_rows = [
        make_transaction(-1, amount=5000.0),
        make_transaction(-2, date="2023-06-04"),
        make_transaction(-3, branch="B9"),
        make_transaction(-4, bank="ZZ"),
    ]
    high_spend_rows = [
        make_transaction(500 + i, account_id=2, amount=5000.0) for i in range(50)
    ]
    transactions_df = table(
        "transactions",
        *map(make_transaction, range(200)),
        *injected_rows,
        *high_spend_rows,
    )
    scores_df = anomalies.compute_anomaly_scores(
        transactions_df, transactions_df.select("account_id")
    )
    top_df = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .select("trans_id", "main_reason")
        .limit(4)
    )
    assert_same_rows(
        top_df, [(-1, "amount"), (-2, "timing"), (-3, "branch"), (-4, "counterparty")]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_every_cleaned_transaction_gets_a_finite_anomaly_score(spark, messy_book):
    scores_df = anomalies.transaction_anomaly_scores(spark, messy_book)
    valid_df = scores_df.where("anomaly_score BETWEEN 0 AND 1e9").select(
        "account_id", "trans_id", "type"
    )
    assert_same_rows(
        valid_df,
        fetch_sql_rows(messy_book, "SELECT account_id, trans_id, type FROM cleaned"),
    )


def test_anomaly_scores_rank_confirmed_fraud_above_cleared_cases(spark, large_book):
    reviews_df = spark.read.parquet(table_path(large_book, "fraud_reviews")).dropna()
    scores_df = anomalies.transaction_anomaly_scores(spark, large_book)
    labelled_pdf = (
        scores_df.join(reviews_df, "trans_id")
        .select("verdict", "anomaly_score")
        .toPandas()
    )
    assert (
        area_under_roc(labelled_pdf.verdict == "FRAUD", labelled_pdf.anomaly_score)
        >= 0.7
    )


def test_recommendations_beat_popularity_baseline_on_held_out_products(
    spark, large_book
):
    profiles_df = recommendations.build_client_profiles(
        *read_tables(spark, large_book, *CLIENT_INPUTS)
    )
    rng = random.Random(3)
    products = recommendations.PRODUCTS
    train_rows = []
    held_out = {}
    popularity = Counter()
    for client_id, *peer_group, holdings_mask in sorted(collect_tuples(profiles_df)):
        owned_products = [
            product for bit, product in enumerate(products) if holdings_mask >> bit & 1
        ]
        if client_id % 5 == 0 and owned_products:
            held_out[client_id] = (
                owned_products.pop(rng.randrange(len(owned_products))),
                owned_products,
            )
        train_rows.append(
            (
                client_id,
                *peer_group,
                sum(1 << products.index(product) for product in owned_products),
            )
        )
        popularity.update(owned_products)

    recommendations_df = recommendations.recommend_products(
        spark.createDataFrame(train_rows, profiles_df.schema), per_client=1
    )
    top_product_by_client = dict(
        collect_tuples(recommendations_df.select("client_id", "product"))
    )
    hits = sum(
        top_product_by_client.get(client_id) == product
        for client_id, (product, _) in held_out.items()
    )
    baseline_hits = sum(
        max(set(products) - set(owned_products), key=popularity.get) == product
        for product, owned_products in held_out.values()
    )
    assert hits > baseline_hits


def test_recommendations_use_similar_clients_and_exclude_loans_for_minors(spark):
    def to_bitmask(*products):
        return sum(1 << recommendations.PRODUCTS.index(product) for product in products)

    tenants = [(40, 3, to_bitmask("ORDER_RENT", "ORDER_UTILITY"))] * 60
    borrowers = [(40, 3, to_bitmask("CARD_BASIC", "LOAN"))] * 90 + [
        (0, 3, to_bitmask("LOAN"))
    ]
    test_clients = [
        (40, 3, to_bitmask("ORDER_RENT")),
        (40, 3, to_bitmask("CARD_BASIC")),
        (0, 3, 0),
        (None, None, 0),
    ]
    rows = [
        (client_id, *profile)
        for client_id, profile in enumerate(test_clients + tenants + borrowers)
    ]
    profiles_df = spark.createDataFrame(
        rows, "client_id long, age_band int, activity int, holdings int"
    )
    recommendations_df = recommendations.recommend_products(
        profiles_df, per_client=1
    ).where("client_id < 4")
    assert_same_rows(
        recommendations_df.select("client_id", "product"),
        [(0, "ORDER_UTILITY"), (1, "LOAN")],
    )


def test_recommendations_exclude_unknown_clients_and_owned_products(spark, messy_book):
    holdings_sql = """
        SELECT client_id, 'LOAN' FROM bank_dispositions JOIN bank_loans USING (account_id)
        UNION SELECT client_id, 'ORDER_' || k_symbol
              FROM bank_dispositions JOIN bank_orders USING (account_id)
        UNION SELECT client_id, 'CARD_' || c.type
              FROM bank_dispositions JOIN bank_cards c USING (disp_id)
    """
    recommendations_df = recommendations.next_product_recommendations(spark, messy_book)
    actual = collect_tuples(recommendations_df.select("client_id", "product"))
    known_ids = {
        client_id
        for (client_id,) in fetch_sql_rows(
            messy_book, "SELECT client_id FROM bank_clients"
        )
    }
    assert actual and len(actual) == len(set(actual))
    assert {client_id for client_id, _ in actual} <= known_ids - {None}
    assert not set(actual) & set(fetch_sql_rows(messy_book, holdings_sql))
