"""Test approximate quantiles against exact ranks, and models against simple baselines on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from spokewise.plans.cross_checks import expand_sql
from spokewise.plans.hiring.datasets import POSTING_SCHEMA
from spokewise.plans.hiring.pay_model import estimate_pay, salary_estimate
from spokewise.plans.hiring.salaries import skill_salary_quantiles
from spokewise.plans.hiring.skill_model import posting_skill_suggestions, suggest_skills
from spokewise.plans.stations.demand import (
    cluster_profiles,
    forecast_last_day,
    station_demand_forecast,
    station_usage_clusters,
    usage_profiles,
)
from spokewise.plans.stations.empty_risk import score_last_day, station_empty_risk
from spokewise.plans.stations.feed_health import delay_quantiles, ingest_delay_quantiles
from tests.builders import at, make_df, collect_rows
from tests.oracle import assert_same_rows, run_sql, fetch_sql_rows


def sql_to_pandas(query, data_dir):
    return run_sql(expand_sql(query), data_dir).to_pandas()


def mean_squared_error(predictions, actuals) -> float:
    return ((predictions - actuals) ** 2).mean()


def assert_quantiles(
    sorted_values: list, estimates: list, quantiles: list[float], relative_error: float
):
    tolerance = relative_error * len(sorted_values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_ingest_delay_quantiles_are_within_rank_error(spark, data_dir):
    hourly_delays = fetch_sql_rows(
        "SELECT date_trunc('hour', msg_ts), list_sort(list(floor((epoch_us(msg_ts) - epoch_us(crt_dttm)) / 1000))) "
        "FROM ${parsed_snapshots} WHERE crt_dttm IS NOT NULL GROUP BY 1",
        data_dir,
    )
    actual = {
        hour: stats
        for hour, *stats in collect_rows(ingest_delay_quantiles(spark, data_dir))
    }
    assert len(actual) == len(hourly_delays)
    for hour, delays in hourly_delays:
        count, *estimates, max_delay = actual[hour]
        assert (count, max_delay) == (len(delays), delays[-1])
        assert_quantiles(delays, estimates, [0.5, 0.95, 0.99], 0.001)


def test_negative_delay_is_rounded_down(spark, log):
    log.add_snapshot(None, at(1), 0, arrives=at(1, seconds=-0.0005))
    assert collect_rows(delay_quantiles(log.records(spark))) == [
        (at(), 1, -1, -1, -1, -1)
    ]


def test_salary_quartiles_are_within_rank_error(spark, data_dir):
    salary_groups = fetch_sql_rows(
        "SELECT skill_abr, currency, list_sort(list(salary)) FROM ("
        "SELECT job_id, skill_abr, currency, max(annual_salary) AS salary "
        "FROM ${posting_annual_salary} JOIN job_skills USING (job_id) GROUP BY ALL"
        ") WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(skill_salary_quantiles(spark, data_dir))
    }
    assert len(actual) == len(salary_groups)
    for skill, currency, salaries in salary_groups:
        count, *estimates = actual[skill, currency]
        assert count == len(salaries)
        assert_quantiles(salaries, estimates, [0.25, 0.5, 0.75], 0.01)


def test_forecast_outperforms_station_hour_mean_baseline(spark, data_dir):
    hourly = sql_to_pandas("SELECT * FROM ${station_hourly_flow}", data_dir)
    training = hourly[hourly.ymd < hourly.ymd.max()]
    result = station_demand_forecast(spark, data_dir).toPandas()
    station_hour_means = (
        training.groupby(["stt_id", "hh"]).rent_cnt.mean().rename("usual")
    )
    hour_means = result.hh.map(training.groupby("hh").rent_cnt.mean())
    baseline = (
        result.join(station_hour_means, on=["stt_id", "hh"])
        .usual.fillna(hour_means)
        .fillna(0)
    )

    assert (
        len(result) == len(hourly) - len(training) and (result.predicted_cnt >= 0).all()
    )
    assert mean_squared_error(
        result.predicted_cnt, result.rent_cnt
    ) < mean_squared_error(baseline, result.rent_cnt)


def test_forecast_excludes_last_day_from_training_and_handles_unseen_stations_and_hours(
    spark,
):
    def run_forecast(last_day_rentals):
        target_keys = [("A", "08"), ("A", "09"), ("new", "08")]
        rows = [("A", "20250301", "08", 4)] + [
            (station, "20250302", hh, last_day_rentals) for station, hh in target_keys
        ]
        hourly_df = make_df(
            spark, rows, "stt_id string, ymd string, hh string, rent_cnt bigint"
        )
        return sorted(
            collect_rows(forecast_last_day(hourly_df), "stt_id", "hh", "predicted_cnt")
        )

    assert (
        run_forecast(0)
        == run_forecast(1000)
        == [("A", "08", 4.0), ("A", "09", 0.0), ("new", "08", 4.0)]
    )


def test_empty_risk_outperforms_empty_rate_by_bike_count_baseline(spark, data_dir):
    examples = sql_to_pandas(
        "WITH counts AS (SELECT * FROM ${station_readings} WHERE tot_prk_cnt IS NOT NULL) "
        "SELECT now.stt_id, now.crt_dttm, now.tot_prk_cnt, min(later.tot_prk_cnt) <= 0 AS went_empty "
        "FROM counts now JOIN counts later ON later.stt_id = now.stt_id AND later.crt_dttm > now.crt_dttm "
        "AND later.crt_dttm <= now.crt_dttm + INTERVAL 1800 SECOND WHERE now.tot_prk_cnt > 0 GROUP BY ALL",
        data_dir,
    )
    last_day = examples.crt_dttm.max().normalize()
    training = examples[examples.crt_dttm < last_day - np.timedelta64(1800, "s")]
    result = station_empty_risk(spark, data_dir).toArrow().to_pandas()
    result["crt_dttm"] = result.crt_dttm.dt.tz_localize(None)
    empty_rates = training.groupby(
        training.tot_prk_cnt.clip(upper=11)
    ).went_empty.mean()
    baseline = result.tot_prk_cnt.clip(upper=11).map(empty_rates).fillna(0)

    assert (
        len(result)
        == len(result.merge(examples))
        == (examples.crt_dttm >= last_day).sum()
    )
    assert result.risk.between(0, 1).all()
    assert mean_squared_error(
        result.risk, result.went_empty
    ) < 0.9 * mean_squared_error(baseline, result.went_empty)


def test_empty_risk_does_not_leak_future_data(spark):
    def score_risks(future_count):
        readings = [
            ("A", at(10 * step), step * step % 7 if step <= 100 else future_count)
            for step in range(110)
        ]
        scored_df = score_last_day(
            make_df(
                spark, readings, "stt_id string, crt_dttm timestamp, tot_prk_cnt int"
            )
        )
        return {
            ts: risk
            for ts, risk in collect_rows(scored_df, "crt_dttm", "risk")
            if ts <= at(1000)
        }

    risks = score_risks(future_count=0)
    assert len(risks) > 10 and risks == pytest.approx(score_risks(future_count=50))


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    hourly = sql_to_pandas("SELECT * FROM ${station_hourly_flow}", data_dir)
    rentals = hourly.pivot_table(
        "rent_cnt", index="stt_id", columns="hh", aggfunc="sum", fill_value=0
    )
    rentals = rentals[rentals.sum(axis=1) >= 20]
    result = (
        station_usage_clusters(spark, data_dir)
        .toPandas()
        .set_index("stt_id")
        .sort_index()
    )
    profiles = rentals.div(rentals.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert result.rent_cnt.to_dict() == rentals.sum(axis=1).to_dict() and set(
        result.cluster_no
    ) == {0, 1, 2, 3}
    assert np.allclose(result.centre_distance, distances.min(axis=1))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, distinct):
    rows = [(f"s{i}", f"{min(i, distinct - 1):02d}", 20) for i in range(30)] + [
        ("quiet", "23", 19)
    ]
    clustered_df = cluster_profiles(
        usage_profiles(make_df(spark, rows, "stt_id string, hh string, rent_cnt int"))
    )
    cluster_ids = [
        cluster_id for (cluster_id,) in collect_rows(clustered_df, "cluster_no")
    ]
    assert len(cluster_ids) == 30 and set(cluster_ids) == set(range(min(distinct, 4)))


def test_salary_estimate_outperforms_experience_level_mean_baseline(spark, data_dir):
    jobs = sql_to_pandas(
        "SELECT job_id, coalesce(min(formatted_experience_level), '') AS level, "
        "(SELECT max(annual_salary) FROM ${posting_annual_salary} s "
        "WHERE s.job_id = p.job_id AND currency = 'USD') AS pay "
        "FROM postings p WHERE job_id IS NOT NULL GROUP BY job_id",
        data_dir,
    ).merge(salary_estimate(spark, data_dir).toPandas(), how="outer", validate="1:1")
    assert jobs.pay.equals(jobs.annual_salary) and (jobs.estimated_salary > 0).all()

    labeled = jobs.dropna(subset="pay").assign(log_pay=lambda df: np.log(df.pay))
    training = labeled[~labeled.held_out]
    held_out = labeled[labeled.held_out]
    baseline = held_out.level.map(training.groupby("level").log_pay.mean())
    log_mae = (np.log(held_out.estimated_salary) - held_out.log_pay).abs().mean()
    assert log_mae < 0.9 * (baseline - held_out.log_pay).abs().mean()


def test_held_out_salaries_are_excluded_from_training(spark):
    common_fields = {"title": "Clerk", "currency": "USD", "pay_period": "YEARLY"}
    postings = [
        {"job_id": job_id, "med_salary": pay, **common_fields}
        for job_id, pay in [(1, 40_000), (-5, 10**9)]
    ]
    postings += [{"job_id": 2}, {"job_id": None}]
    estimates = collect_rows(
        estimate_pay(make_df(spark, postings, POSTING_SCHEMA)),
        "job_id",
        "held_out",
        "estimated_salary",
    )
    assert_same_rows(
        estimates, [(1, False, 40_000.0), (-5, True, 40_000.0), (2, False, 40_000.0)]
    )


def test_skill_suggestions_match_or_outperform_title_frequency_baseline(
    spark, data_dir
):
    ((baseline_hits,),) = fetch_sql_rows(
        "WITH jobs AS (SELECT job_id, min(title) AS title FROM postings WHERE job_id IS NOT NULL GROUP BY job_id), "
        "tags AS (SELECT DISTINCT * FROM jobs JOIN job_skills USING (job_id) WHERE skill_abr IS NOT NULL) "
        "SELECT count(*) FROM (SELECT j.job_id, skill_abr FROM jobs j, tags t "
        "WHERE j.job_id % 5 = 0 AND t.job_id % 5 <> 0 GROUP BY j.job_id, skill_abr QUALIFY row_number() OVER ("
        "PARTITION BY j.job_id ORDER BY count_if(j.title IS NOT DISTINCT FROM t.title) DESC, count(*) DESC, skill_abr"
        ") <= 3) JOIN tags USING (job_id, skill_abr)",
        data_dir,
    )
    suggestions = collect_rows(posting_skill_suggestions(spark, data_dir))
    ((job_count,),) = fetch_sql_rows(
        "SELECT count(DISTINCT job_id) FROM postings", data_dir
    )
    assert (
        len(suggestions)
        == len({(job_id, skill) for job_id, _, _, skill in suggestions})
        == 3 * job_count
    )
    tags = set(fetch_sql_rows("SELECT job_id, skill_abr FROM job_skills", data_dir))
    hits = {
        (job_id, skill) for job_id, _, held_out, skill in suggestions if held_out
    } & tags
    assert len(hits) >= baseline_hits


def test_suggestions_use_only_skills_seen_in_training(spark, no_broadcasts):
    postings = [
        (1, "Cook", None),
        (5, "Cook", ""),
        (2, None, None),
        (None, "Cook", None),
    ]
    postings_df = make_df(
        spark, postings, "job_id bigint, title string, description string"
    )
    tags = [(1, "KNIFE"), (1, None), (2, "ALL"), (5, "HELD"), (99, "UNKNOWN")]
    suggestions = collect_rows(
        suggest_skills(
            postings_df, make_df(spark, tags, "job_id bigint, skill_abr string")
        )
    )
    expected = [(job_id, skill) for job_id in (1, 2, 5) for skill in ("ALL", "KNIFE")]
    assert sorted((job_id, skill) for job_id, _, _, skill in suggestions) == expected
    assert (5, 1, True, "KNIFE") in suggestions


def test_suggestions_use_all_skills_per_term_and_all_postings_per_job(spark):
    # The six most frequent skills for "alpha" and "beta" are unique to each term; only the seventh is shared.
    postings = [(5, None, "alpha and more words"), (5, None, "beta")]
    tags = []
    for i, term in enumerate(["alpha", "beta", *"cdefghij"] * 40):
        postings.append((job_id := 5 * i + 1, None, term))
        tags += [(job_id, f"{term}{j}") for j in range(6)] + [(job_id, "SHARED")] * (
            i < 300 and len(term) > 1
        )
    postings_df = make_df(
        spark, postings, "job_id bigint, title string, description string"
    )
    suggestions_df = suggest_skills(
        postings_df, make_df(spark, tags, "job_id bigint, skill_abr string")
    )
    assert (5, 1, True, "SHARED") in collect_rows(suggestions_df)


def test_salary_estimate_uses_terms_from_all_titles_per_job(spark):
    common_fields = {"currency": "USD", "pay_period": "YEARLY"}
    examples = [("Aide", 20_000), ("Surgeon", 200_000)] * 30
    postings = [
        {"job_id": 5 * i + 1, "title": title, "med_salary": pay, **common_fields}
        for i, (title, pay) in enumerate(examples)
    ]
    postings += [
        {"job_id": job_id, "title": title}
        for job_id, title in [(5, "Any"), (10, "Any"), (10, "Surgeon")]
    ]
    estimates = dict(
        collect_rows(
            estimate_pay(make_df(spark, postings, POSTING_SCHEMA)),
            "job_id",
            "estimated_salary",
        )
    )
    assert estimates[10] > 1.5 * estimates[5]


def test_risk_examples_are_materialized_without_vector_columns(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "spokewise.plans.stations.empty_risk.cut_lineage",
        lambda df: captured_dfs.append(df) or df,
    )
    readings = [("A", at(minute), bikes) for minute, bikes in [(0, 2), (5, 0)]]
    scored_df = score_last_day(
        make_df(spark, readings, "stt_id string, crt_dttm timestamp, tot_prk_cnt int")
    )
    assert collect_rows(scored_df) == [("A", at(0), 2, True, 0.0)]
    assert "vector" not in {dtype for df in captured_dfs for _, dtype in df.dtypes}
