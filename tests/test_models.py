"""Tests that models perform well on held-out data and that calibrations satisfy their constraints."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from motorbook.models import predictive
from motorbook.models.anomalies import rank_anomalies
from motorbook.models.calibration import balance_surcharges, cap_renewals
from motorbook.queries import models, rules_sql as sql
from motorbook.queries.catalog import all_queries
from motorbook.queries.cleaning import policy_clean
from tests.builders import claim, claims, policies, policy, collect_sorted_rows, table
from tests.comparing import run_sql

TERMS = ["base", "senior", "old_vehicle", "damaged", "uninsured"]


def join_with_policies(result_df, warehouse_dir):
    policies_pdf = run_sql(warehouse_dir, sql.RATED_POLICIES).to_pandas()
    scored_pdf = result_df.toArrow().to_pandas()
    assert sorted(scored_pdf.id) == sorted(policies_pdf.id)
    return scored_pdf.merge(policies_pdf, on="id")


def log_loss(labels, probs):
    return -np.log(np.where(labels == 1, probs, 1 - probs)).mean()


def roc_area(labels, scores):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_response_model_outperforms_two_rule_baseline(spark, warehouses):
    pdf = join_with_policies(
        models.response_model(spark, warehouses["medium"]), warehouses["medium"]
    )
    assert (pdf.held_out == (pdf.id % 5 == 0)).all()
    pdf = pdf[pdf.response.isin([0, 1])].assign(
        cell=lambda rows: rows.damaged * 2 + rows.uninsured
    )
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    assert log_loss(test.response, test.probability) < 0.85 * log_loss(
        test.response, train.response.mean()
    )
    baseline_probs = test.cell.map(train.groupby("cell").response.mean())
    assert roc_area(test.response, test.probability) > roc_area(
        test.response, baseline_probs
    )


def test_propensity_model_outperforms_rule_based_risk_score(spark, warehouses):
    warehouse_dir = warehouses["medium"]
    pdf = join_with_policies(
        models.claim_propensity_model(spark, warehouse_dir), warehouse_dir
    )
    assert (
        pdf.claimed
        == pdf.id.isin(
            run_sql(warehouse_dir, sql.CLAIM_TOTALS)["customer_id"].to_pylist()
        )
    ).all()
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    assert log_loss(test.claimed, test.probability) < 0.98 * log_loss(
        test.claimed, train.claimed.mean()
    )
    assert roc_area(test.claimed, test.probability) > roc_area(
        test.claimed, test.risk_score
    )


def test_severity_model_outperforms_mean_log_amount_baseline(spark, warehouses):
    scored_pdf = (
        models.claim_severity_model(spark, warehouses["medium"]).toArrow().to_pandas()
    )
    log_amounts = np.log(scored_pdf.claim_amount.astype(float))
    test_mask = scored_pdf.held_out
    mse = ((np.log(scored_pdf.predicted_amount) - log_amounts)[test_mask] ** 2).mean()
    assert (
        mse
        < 0.9 * ((log_amounts[~test_mask].mean() - log_amounts[test_mask]) ** 2).mean()
    )


def test_held_out_labels_do_not_leak_and_saved_model_reproduces_scores(
    spark, warehouses, tmp_path
):
    clean_df = policy_clean(spark, warehouses["awkward"])
    flipped_df = clean_df.withColumn(
        "response", expr("if(id % 5 = 0, 1 - response, response)")
    )
    result = predictive.train_response(clean_df, f"{tmp_path}/plain")
    predictive.train_response(flipped_df, f"{tmp_path}/flipped")
    probs = dict(collect_sorted_rows(result.scored, "id", "probability"))
    rescored_df = predictive.RatingTable.load(spark, f"{tmp_path}/flipped").score(
        clean_df.drop("response")
    )
    assert dict(collect_sorted_rows(rescored_df, "id", "probability")) == pytest.approx(
        probs, abs=1e-9
    )
    assert all(0 < prob < 1 for prob in probs.values())

    test = result.scored.where("held_out AND response IN (0, 1)").toArrow().to_pandas()
    assert result.quality["log_loss"] == pytest.approx(
        log_loss(test.response, test.probability)
    )
    assert result.quality["roc_area"] == pytest.approx(
        roc_area(test.response, test.probability), abs=0.01
    )


def test_severity_predictions_are_finite_and_positive_for_edge_cases(spark, warehouses):
    amounts = (
        models.claim_severity_model(spark, warehouses["awkward"])
        .toArrow()["predicted_amount"]
        .to_numpy()
    )
    assert len(amounts) and np.isfinite(amounts).all() and (amounts > 0).all()


@pytest.mark.parametrize(
    "responses",
    [{5: 1}, {1: 0}, {1: 1, 2: 1, 3: None}],
    ids=["none", "one", "all alike"],
)
def test_scores_all_policies_with_degenerate_training_data(spark, tmp_path, responses):
    policies_df = policies(
        spark, *[policy(key, response=response) for key, response in responses.items()]
    )
    probs = collect_sorted_rows(
        predictive.train_response(policies_df, f"{tmp_path}/model").scored,
        "probability",
    )
    assert len(probs) == len(responses) and all(0 <= prob <= 1 for (prob,) in probs)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__ == models.__name__
    ],
)
def test_model_queries_handle_empty_warehouse(spark, warehouses, name):
    result_df = all_queries()[name](spark, warehouses["empty"])
    assert len(result_df.collect()) == (
        len(TERMS) if name == "balanced_surcharges" else 0
    )


@pytest.mark.parametrize("warehouse", ["medium", "awkward"])
def test_segments_converge_with_inertia_no_worse_than_mean_split(
    spark, warehouses, warehouse
):
    pdf = join_with_policies(
        models.policy_segments(spark, warehouses[warehouse]), warehouses[warehouse]
    )
    points = (
        pdf[["age", "risk_score"]]
        .astype(float)
        .assign(price=np.log(pdf.final_premium.astype(float).clip(1)))
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    nearest = centroids.index[
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert set(pdf.segment) <= set(range(8)) and (nearest == pdf.segment).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(pdf.segment) <= compute_inertia((points > 0) @ [1, 2, 4])


def test_injected_anomaly_is_ranked_first_for_review(spark):
    rng = random.Random(5)
    inliers = [
        claim(
            f"C{key}",
            key % 40,
            rng.randrange(800, 1200),
            claim_date=date(2022, 1, 1) + timedelta(key * 2),
        )
        for key in range(400)
    ]
    anomalies = [claim("large", 3, 900_000, claim_date=date(2023, 2, 12))]
    edge_cases = [
        claim("refund", 4, -50),
        claim("only", 99, 0),
        claim("mistyped", 5, 900, claim_date=date(2099, 1, 1)),
    ]
    ranked_df = rank_anomalies(claims(spark, *inliers, *anomalies, *edge_cases))
    ranks, scores, ids = zip(
        *collect_sorted_rows(ranked_df, "review_rank", "anomaly_score", "claim_id")
    )
    assert ranks == tuple(range(1, 405)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert ids[0] == "large" and scores[ids.index("mistyped")] == 0


@pytest.mark.parametrize("warehouse", ["small", "awkward"])
def test_expected_loss_matches_actual_loss_for_every_term(spark, warehouses, warehouse):
    losses_sql = f"""
        SELECT customer_id AS id, sum(claim_amount) AS loss
        FROM ({sql.VALID_CLAIMS}) WHERE claim_amount > 0 GROUP BY customer_id"""
    policy_losses_sql = f"""
        SELECT true AS base, * REPLACE (coalesce(loss, 0) AS loss)
        FROM ({sql.RATED_POLICIES}) LEFT JOIN ({losses_sql}) USING (id) WHERE annual_premium > 0"""
    pdf = run_sql(warehouses[warehouse], policy_losses_sql).to_pandas()
    terms = {
        row.term: row
        for row in models.balanced_surcharges(spark, warehouses[warehouse]).collect()
    }
    factors = np.prod(
        [np.where(pdf[name], terms[name].factor, 1) for name in TERMS], axis=0
    )
    expected_loss = pdf.annual_premium.astype(float) * factors
    for name in TERMS:
        assert (terms[name].policies, terms[name].actual_loss) == (
            pdf[name].sum(),
            pdf.loss[pdf[name]].sum(),
        )
        assert expected_loss[pdf[name]].sum() == pytest.approx(
            float(terms[name].actual_loss), rel=1e-9
        )


def test_calibration_converges_when_one_policy_dominates_losses(spark):
    rules = [
        {},
        {"age": 70},
        {"vehicle_age": "> 2 Years"},
        {"vehicle_damage": "Yes"},
        {"previously_insured": 0},
    ]
    fleet_policy = policy(
        9, annual_premium=Decimal(10**9), age=70, vehicle_damage="Yes"
    )
    policies_df = policies(
        spark, fleet_policy, *[policy(key, **rule) for key, rule in enumerate(rules)]
    )
    claims_df = claims(
        spark,
        claim("fleet", 9, 8 * 10**8),
        *[claim(f"C{i}", i, 100 * (i + 1)) for i in range(5)],
    )
    result = balance_surcharges(policies_df, claims_df)
    assert result.converged
    assert [row.factor for row in result.terms.collect()] == pytest.approx(
        [0.1, 2, 3, 4, 5], rel=1e-8
    )


def test_rule_without_losses_is_reported_as_not_converged(spark):
    assert not balance_surcharges(
        policies(spark, policy(1), policy(2, age=70)), claims(spark, claim("a"))
    ).converged


@pytest.mark.parametrize("warehouse", ["small", "awkward"])
def test_renewal_capping_is_revenue_neutral(spark, warehouses, warehouse):
    path = warehouses[warehouse]
    caps = run_sql(
        path,
        "SELECT id, 1.25 * final_premium::DOUBLE AS ceiling FROM served_premium WHERE ceiling > 0",
    )
    pdf = (
        models.renewal_rate_capping(spark, path)
        .toArrow()
        .to_pandas()
        .merge(caps.to_pandas(), how="left")
    )
    premiums = pdf.final_premium.astype(float)
    assert pdf.uplift.nunique() == 1 and pdf.uplift[0] > 1
    assert list(pdf.charged_premium) == pytest.approx(
        list(np.fmin(premiums * pdf.uplift, pdf.ceiling))
    )
    assert pdf.charged_premium.sum() == pytest.approx(premiums.sum(), rel=1e-12)


@pytest.mark.parametrize(
    ("stored", "uplift", "charges"),
    [
        ([80, 90], 1, [100, 100]),
        ([40, None], 1.5, [50, 150]),
        ([40, 120], 1.5, [50, 150]),
        ([40, 80], None, [50, 100]),
    ],
    ids=["no rise too high", "one capped", "just enough room", "no room"],
)
def test_renewal_capping_uses_minimum_feasible_uplift(spark, stored, uplift, charges):
    def build_premiums(amounts):
        rows = [(key, amount and Decimal(amount)) for key, amount in enumerate(amounts)]
        return table(spark, rows, "id bigint, final_premium decimal(14,2)")

    capped_df = cap_renewals(build_premiums([100, 100]), build_premiums(stored))
    assert collect_sorted_rows(capped_df, "uplift", "charged_premium") == [
        (uplift, charge) for charge in charges
    ]


def test_model_keeps_rare_category_and_reports_non_convergence(
    spark, tmp_path, monkeypatch
):
    common = [
        policy(5 * key + 1, region_code=float(key % 600), response=int(key < 600))
        for key in range(2400)
    ]
    rare = [policy(5 * key + 2, region_code=999.0, response=1) for key in range(3)]
    model = predictive.train_response(
        policies(spark, *common, *rare), f"{tmp_path}/whole"
    ).model
    effects = model.effects["region"]
    assert (
        model.converged
        and len(effects) == 601
        and effects.pop("999.0") > max(effects.values()) + 0.1
    )

    monkeypatch.setattr(predictive, "MAX_ITERATIONS", 1)
    predictive.train_response(policies(spark, *common, *rare), f"{tmp_path}/stopped")
    assert not predictive.RatingTable.load(spark, f"{tmp_path}/stopped").converged
