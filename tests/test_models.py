"""Test the models on holdout data and with little or no training data."""

import json
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from dialtide.functions.periods import midnight
from dialtide.models.callbacks import (
    callback_connect_model,
    request_examples,
    score_callbacks,
)
from dialtide.models.drivers import ACTIVITY_FEATURES, driver_contact_segments
from dialtide.models.forecast import call_volume_forecast
from dialtide.models.themes import escalation_comment_themes
from dialtide.models.tickets import (
    comment_issue_model,
    score_tickets,
    ticket_escalation_model,
)
from dialtide.settings import COMMENT_KEY, TRAINING_END
from dialtide.sources.schemas import SCHEMAS
from dialtide.sources.tables import read_table
from tests.support import assert_matches_statement, local_to_utc, collect_sorted_rows

EARLY = local_to_utc("2023-03-01 12:00")
LATE = local_to_utc("2023-03-25 12:00")


def area_under_curve(scored_df, label):
    scored_pdf = scored_df.toPandas()
    ranks = scored_pdf["probability"].rank()
    is_positive = scored_pdf[label] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def repartition_tables(spark, source):
    """Repartition every source table, changing its physical layout but not its rows."""
    return {name: read_table(spark, source, name).repartition(3) for name in SCHEMAS}


def detail(comment, issue, **overrides):
    """Build an escalated ticket detail row. All ticket comments in these tests are synthetic."""
    extra_data = json.dumps({COMMENT_KEY: comment})
    return {
        "extra_data": extra_data,
        "issue_v2": issue,
        "actions_taken_v2": "Escalate To X",
        **overrides,
    }


@pytest.mark.parametrize(
    ("train", "score", "label", "outcomes", "least"),
    [
        (
            callback_connect_model,
            score_callbacks,
            "connected",
            "first_dial_outcomes",
            0.65,
        ),
        (
            ticket_escalation_model,
            score_tickets,
            "escalated",
            "escalation_outcomes",
            0.80,
        ),
    ],
)
def test_classifier_meets_minimum_holdout_auc_and_is_reproducible(
    spark, sample, tmp_path, train, score, label, outcomes, least
):
    model_path = str(tmp_path / "model")
    scored_df = train(spark, sample, model=model_path)
    assert_matches_statement(scored_df.drop("probability"), sample, outcomes)
    assert area_under_curve(scored_df, label) >= least

    probabilities = collect_sorted_rows(scored_df, "id", "probability")
    assert set(probabilities) <= set(
        collect_sorted_rows(score(spark, sample, model=model_path, since=TRAINING_END))
    )
    assert (
        collect_sorted_rows(
            train(spark, repartition_tables(spark, sample)), "id", "probability"
        )
        == probabilities
    )


@pytest.mark.parametrize(
    ("train", "outcomes"),
    [
        (callback_connect_model, "first_dial_outcomes"),
        (ticket_escalation_model, "escalation_outcomes"),
    ],
)
def test_classifier_scores_every_row_of_messy_data(spark, messy, train, outcomes):
    scored_df = train(spark, messy)
    assert_matches_statement(scored_df.drop("probability"), messy, outcomes)
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted_rows(scored_df, "probability")
    )


def test_probability_defaults_to_half_without_training_data(spark, tables):
    source = tables(
        sf_cases=[{"created_at": LATE}], sf_case_cc_details=[{"case_cc_id": 1}]
    )
    assert collect_sorted_rows(ticket_escalation_model(spark, source)) == [(1, 0, 0.5)]


def test_request_features_use_prior_callbacks_without_label_leakage(spark, tables):
    def make_connected_leg(number, created_at):
        leg = {
            "campaign_id": "38",
            "system_disposition": "CONNECTED",
            "dialed_time": created_at,
        }
        return {**leg, "phone": f"{number:010d}", "created_at": created_at}

    own_disposition = {
        "outbound_request_log_id": 1,
        "disposition_id": 1,
        "disposition_type": "disposed",
    }
    source = tables(
        outbound_request_logs=[
            {"mobile": f"{n:010d}", "created_at": LATE} for n in (1, 2, 3, 4)
        ],
        outbound_call_dispositions=[own_disposition],
        disposed_calls=[
            make_connected_leg(1, EARLY),
            make_connected_leg(2, LATE),
            make_connected_leg(3, EARLY),
        ],
    )
    request_features = [
        features
        for _, features in collect_sorted_rows(
            request_examples(spark, source), "id", "traits"
        )
    ]
    own_dial, simultaneous_dial, earlier_dial, no_dial = request_features
    assert own_dial == simultaneous_dial == no_dial != earlier_dial


def test_issue_model_meets_minimum_accuracy_and_is_reproducible(spark, sample):
    predictions_df = comment_issue_model(spark, sample)
    assert_matches_statement(
        predictions_df.drop("predicted_issue"), sample, "comments_to_classify"
    )
    labelled_pdf = predictions_df.dropna(subset=["recorded_issue"]).toPandas()
    assert (
        labelled_pdf["recorded_issue"] == labelled_pdf["predicted_issue"]
    ).mean() >= 0.75
    assert collect_sorted_rows(
        comment_issue_model(spark, repartition_tables(spark, sample))
    ) == collect_sorted_rows(predictions_df)


@pytest.mark.parametrize(("known", "expected"), [(0, None), (1, "fare"), (2, "delay")])
def test_issue_model_predicts_only_labels_seen_in_training(
    spark, tables, known, expected
):
    training_rows = [
        detail("billed twice", " Fare ;App"),
        detail("देर से आया", "Delay"),
    ]
    source = tables(
        sf_case_cc_details=[*training_rows[:known], detail("बहुत देर", ";Fare")]
    )
    actual = collect_sorted_rows(
        comment_issue_model(spark, source), "recorded_issue", "predicted_issue"
    )
    assert actual == [(None, expected)]


def test_issue_model_handles_thousands_of_classes(spark, tables):
    labels = ["".join(letters) for letters in product("abcdefghijklmn", repeat=3)]
    details = [
        detail(f"{label}x {label[0]}", label, created_at=ts)
        for label in labels
        for ts in (EARLY, LATE)
    ]
    predictions_df = comment_issue_model(spark, tables(sf_case_cc_details=details))
    assert collect_sorted_rows(predictions_df, "recorded_issue", "predicted_issue") == [
        (label, label) for label in labels
    ]


def test_forecast_has_no_lookback_limit(spark, tables):
    start_ts = local_to_utc("2022-01-03 09:10")
    responses = [
        {"customer_crt_id": str(n), "response_ts": start_ts + timedelta(n)}
        for n in range(7)
    ]
    forecast_df = call_volume_forecast(spark, tables(caller_responses=responses))
    assert [
        hour.hour
        for hour, _, forecast in collect_sorted_rows(forecast_df)
        if forecast == 1
    ] == [9] * 7


@pytest.mark.parametrize("tables_name", ["sample", "large"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, tables_name):
    source = request.getfixturevalue(tables_name)
    _, actual, forecast = zip(*collect_sorted_rows(call_volume_forecast(spark, source)))
    previous_week_df = call_volume_forecast(
        spark, source, start=TRAINING_END - timedelta(weeks=1)
    )
    _, baseline, _ = zip(*collect_sorted_rows(previous_week_df))
    assert (
        np.abs(np.subtract(actual, forecast)).sum()
        < np.abs(np.subtract(actual, baseline)).sum()
    )


def test_forecast_covers_full_week_without_future_data_leakage(spark, any_source):
    forecast_df = call_volume_forecast(spark, any_source)
    assert_matches_statement(
        forecast_df.drop("forecast_sessions"), any_source, "hourly_sessions"
    )
    predictions = [value for _, _, value in collect_sorted_rows(forecast_df)]
    assert np.isfinite(predictions).all() and min(predictions) >= 0

    responses_df = read_table(spark, any_source, "caller_responses")
    training_source = {
        "caller_responses": responses_df.where(
            col("response_ts") < midnight(TRAINING_END)
        )
    }
    training_only_predictions = [
        value
        for _, _, value in collect_sorted_rows(
            call_volume_forecast(spark, training_source)
        )
    ]
    assert training_only_predictions == pytest.approx(predictions)


def test_forecast_extrapolates_linear_trend(spark, tables):
    responses = [
        {
            "customer_crt_id": f"{day}-{n}",
            "response_ts": local_to_utc("2023-01-02 09:10") + timedelta(day),
        }
        for day in range(21)
        for n in range(day // 7 + 1)
    ]
    forecast_df = call_volume_forecast(
        spark, tables(caller_responses=responses), start=date(2023, 1, 23)
    )
    for hour, _, forecast in collect_sorted_rows(forecast_df):
        assert forecast == pytest.approx(4 if hour.hour == 9 else 0)


def test_driver_segments_are_compact_and_reproducible(spark, sample):
    segments_df = driver_contact_segments(spark, sample)
    segments_pdf = segments_df.toPandas()
    features = np.log1p(segments_pdf[list(ACTIVITY_FEATURES)])
    residuals = features - features.groupby(segments_pdf["segment"]).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (
        (features - features.mean()) ** 2
    ).sum().sum()
    assert (
        features.sum(axis=1)
        .groupby(segments_pdf["segment"])
        .mean()
        .is_monotonic_increasing
    )
    assert set(segments_pdf["segment"]) == set(range(5))
    assert collect_sorted_rows(
        driver_contact_segments(spark, repartition_tables(spark, sample))
    ) == collect_sorted_rows(segments_df)


def test_every_valid_driver_is_assigned_a_segment(spark, any_source):
    segments_df = driver_contact_segments(spark, any_source)
    assert_matches_statement(segments_df.drop("segment"), any_source, "driver_activity")
    assert segments_df.where("segment BETWEEN 0 AND 4").count() == segments_df.count()


def test_identical_drivers_form_one_segment(spark, tables):
    segments_df = driver_contact_segments(spark, tables(drivers=[{}] * 3))
    assert collect_sorted_rows(segments_df, "segment") == [(0,)] * 3


def test_themes_are_complete_issue_specific_phrases(spark, tables):
    details = [
        *[detail("Second contact: charged TWICE for one trip. Ref 12", "Fare;App")] * 6,
        *[detail("Second contact: toll was added", " fare")] * 4,
        *[detail("Second contact. " + "filler " * 3000 + ". Driver came late", "Delay")]
        * 5,
        *[
            detail(
                "Second contact: solved on the call", "Delay", actions_taken_v2="Refund"
            )
        ]
        * 9,
        *[detail("Second contact: app crashed", "App")] * 12,
        *[detail("Second contact: says app crashed", "App")] * 3,
        detail(None, None),
    ]
    themes_df = escalation_comment_themes(spark, tables(sf_case_cc_details=details))
    actual = collect_sorted_rows(
        themes_df.where(~col("theme").contains("filler")), "issue", "theme", "mentions"
    )
    assert actual == [
        ("app", "app crashed", 15),
        ("delay", "driver came late", 5),
        ("fare", "charged twice for one trip", 6),
        ("fare", "toll was added", 4),
    ]


def test_long_themes_are_not_truncated_and_only_noise_is_filtered(spark, tables):
    long_theme = "the driver took a much longer route than the app had first shown"
    short_themes = [
        f"{word} missing" for word in ("box", "bill", "seal", "cash", "key", "label")
    ]
    details = [
        *(detail(f"{prefix} {long_theme} {prefix}ly", "Fare") for prefix in "abcdefgh"),
        *[detail(f"{theme}.", "Loss") for theme in short_themes] * 30,
        *[detail("caller said thanks", "Loss")] * 3,
    ]
    themes_df = escalation_comment_themes(spark, tables(sf_case_cc_details=details))
    assert collect_sorted_rows(themes_df, "issue", "theme", "mentions") == [
        ("fare", long_theme, 8),
        *(("loss", theme, 30) for theme in sorted(short_themes)),
    ]
