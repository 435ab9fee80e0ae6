"""Tests for skill vote aggregation, using synthetic jobs and skills."""

from __future__ import annotations

from collections import Counter
from random import Random

from spokewise.plans.hiring import skill_model
from tests.builders import make_df, plan_of, collect_rows
from tests.oracle import assert_same_rows

VOTES_SCHEMA = "block int, jobs array<bigint>, votes array<struct<skill_abr: string, vote: double>>"


def test_top_skill_scores_match_full_aggregation_without_explode(spark):
    rng = Random(3)
    vote_rows = [(0, [0], None)]
    totals = {job: Counter() for job in range(60)}
    for block in [0, 1, 2] * 12:
        jobs = rng.sample(range(block, 60, 3), 6)
        votes = [(skill, rng.randrange(3) / 4) for skill in rng.sample("ABCDabé", 4)]
        vote_rows.append((block, jobs, votes))
        for job in jobs:
            totals[job].update({skill: int(vote * 1e12) for skill, vote in votes})
    ranked = {
        job: sorted(sums.items(), key=lambda item: (-item[1], item[0]))
        for job, sums in totals.items()
    }
    scores_df = skill_model.top_skill_scores(make_df(spark, vote_rows, VOTES_SCHEMA), 3)
    expected = [
        (job, skill, score)
        for job in ranked
        for skill, score in ranked[job][:3]
        if score
    ]
    assert_same_rows(collect_rows(scores_df.filter("score > 0")), expected)
    assert "Generate" not in plan_of(scores_df)


def test_suggestions_are_independent_of_block_size(spark, monkeypatch):
    posting_rows = [(job, f"title {job % 7}", None) for job in range(40)]
    postings_df = make_df(
        spark, posting_rows, "job_id bigint, title string, description string"
    )
    tags_df = make_df(
        spark,
        [(job, f"S{job % 9}") for job in range(30)],
        "job_id bigint, skill_abr string",
    )
    expected = collect_rows(skill_model.suggest_skills(postings_df, tags_df))
    monkeypatch.setattr(skill_model, "_JOBS_PER_BLOCK", 4)
    assert_same_rows(
        collect_rows(skill_model.suggest_skills(postings_df, tags_df)), expected
    )
