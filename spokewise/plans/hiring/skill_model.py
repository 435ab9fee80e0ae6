"""Skill suggestions based on a posting's title and description.

Each term contributes a weight to the skills it co-occurs with in labeled jobs. The further a term
deviates from the overall skill distribution, the higher its weight. The model is a table of counts,
so it trains with one join and has no fixed limit on terms or skills. Jobs are scored in blocks: a
term's weights are shuffled once per block, and each task emits only the top skills per job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_union,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    lit,
    lower,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.functions.text import distinct_words
from spokewise.operators.joins import skew_safe_left_join
from spokewise.operators.layout import cut_lineage, ensure_parallelism
from spokewise.operators.relational import top_per_key
from spokewise.plans.hiring.datasets import JOB_SKILLS, POSTINGS, is_held_out
from spokewise.plans.hiring.skills import skill_sets
from spokewise.sources.tables import read_dataset

_TITLE_PREFIX = "title:"
_TITLE_WEIGHT = 10.0

# Smoothing: a term's skill frequency is computed as if this many more jobs had the term without the skill.
_PRIOR_JOBS = 10.0

# A description term is kept only if it co-occurs with some skill this many standard deviations above chance.
_SIGNIFICANCE = 3.0

# Small weight added to the most common skills for every job, as a fallback when its text has little signal.
_FALLBACK_WEIGHT = 0.01

# Target number of jobs that one task scores at a time.
_JOBS_PER_BLOCK = 25_000


def job_terms(postings: DataFrame) -> DataFrame:
    """Return each job's distinct terms across all its rows: full titles, title words and description words."""
    title = array_compact(array_union(distinct_words("title"), array(lower("title"))))
    title_terms = transform(title, lambda term: concat(lit(_TITLE_PREFIX), term))
    terms = concat(title_terms, distinct_words("description"))
    return (
        postings.dropna(subset=["job_id"])
        .select("job_id", explode(terms).alias("term"))
        .distinct()
    )


def compute_term_skill_stats(
    terms: DataFrame, labeled_jobs: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return each term's labeled job count (``jobs``) and its skills with their counts and priors (``evidence``)."""
    # Append a null skill to count the term's jobs in the same pass.
    skill = explode(array_append("skills", lit(None))).alias("skill_abr")
    term_skills = skew_safe_left_join(
        terms, labeled_jobs, ["job_id"], spread_by=["term"]
    ).select("term", skill)
    skill_stats = when(
        col("skill_abr").isNotNull(), struct("skill_abr", "count", "share")
    )
    counts = term_skills.groupBy("term", "skill_abr").count()
    per_term = skew_safe_left_join(
        counts, priors, ["skill_abr"], spread_by=["term"]
    ).groupBy("term")
    return per_term.agg(
        F.max("count").alias("jobs"), collect_list(skill_stats).alias("evidence")
    )


def compute_term_skill_weights(term_stats: DataFrame) -> DataFrame:
    """Return each informative term's skill weights as a ``votes`` array of ``(skill_abr, vote)`` structs."""
    job_count = col("jobs")
    is_title = col("term").startswith(_TITLE_PREFIX)

    def excess_count(stats: Column) -> Column:
        return stats["count"] - job_count * stats["share"]

    def is_significant(stats: Column) -> Column:
        return excess_count(stats) >= _SIGNIFICANCE * sqrt(
            job_count * stats["share"] + 1
        )

    def to_skill_weight(stats: Column) -> Column:
        weight = col("weight") * stats["count"] / (job_count + _PRIOR_JOBS)
        return struct(stats["skill_abr"].alias("skill_abr"), weight.alias("vote"))

    excess = array_max(transform("evidence", excess_count)) / (job_count + _PRIOR_JOBS)
    informative = term_stats.filter(is_title | exists("evidence", is_significant))
    weighted = informative.withColumn(
        "weight", F.pow(excess, 2) * when(is_title, _TITLE_WEIGHT).otherwise(1.0)
    )
    return weighted.select(
        "term", transform("evidence", to_skill_weight).alias("votes")
    )


def top_skill_scores(contributions: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` skills per job by ``score``, breaking ties by ascending skill abbreviation.

    Each input row adds all the weights in ``votes`` to each of its ``jobs``. A job's rows must share a ``block``.
    """

    def score_block(block: pa.Table) -> pa.Table:
        jobs = block["jobs"].combine_chunks()
        weights = block["votes"].combine_chunks()
        flat_job_ids = jobs.flatten().to_numpy()
        sort_order = np.argsort(flat_job_ids)
        job_ids, job_offsets = np.unique(flat_job_ids[sort_order], return_index=True)
        job_row_indices = pc.list_parent_indices(jobs).to_numpy()[sort_order]

        flat = pa.Table.from_struct_array(weights.flatten()).append_column(
            "ballot", pc.list_parent_indices(weights)
        )
        skills = flat.group_by("skill_abr", use_threads=False).aggregate(
            [("ballot", "list"), ("vote", "list")]
        )
        skills = skills.sort_by("skill_abr")
        best, best_ids = np.full(
            (2, min(count, len(skills)), len(job_ids)), -1, np.int64
        )
        for skill, (row_indices, skill_weights) in enumerate(
            zip(skills["ballot_list"], skills["vote_list"])
        ):
            # Sum weights as fixed-point integers so the ranking does not depend on summation order.
            scaled_weights = np.zeros(len(block), np.int64)
            scaled_weights[row_indices.values.to_numpy()] = np.floor(
                skill_weights.values.to_numpy() * 1e12
            )
            score = np.add.reduceat(scaled_weights[job_row_indices], job_offsets)
            for rank, swap in enumerate(best < score):
                best[rank], score = np.where(swap, score, best[rank]), np.where(
                    swap, best[rank], score
                )
                best_ids[rank], skill = np.where(swap, skill, best_ids[rank]), np.where(
                    swap, best_ids[rank], skill
                )
        skill_names = skills["skill_abr"].take(best_ids.ravel())
        return pa.table(
            {
                "job_id": np.tile(job_ids, len(best)),
                "skill_abr": skill_names,
                "score": best.ravel(),
            }
        )

    job_id = col("jobs")[0].alias("job_id")
    skill_abr = col("votes")[0]["skill_abr"].alias("skill_abr")
    schema = contributions.select(
        job_id, skill_abr, lit(None).cast("bigint").alias("score")
    ).schema
    return (
        contributions.filter(size("votes") > 0)
        .groupBy("block")
        .applyInArrow(score_block, schema.toNullable())
    )


def suggest_skills(
    postings: DataFrame, job_skills: DataFrame, count: int = 3
) -> DataFrame:
    """Rank the ``count`` most likely skills for each job. Skills of held-out jobs are excluded from training."""
    terms = cut_lineage(job_terms(postings))
    jobs = postings.select("job_id").dropna().distinct()
    labeled_jobs = cut_lineage(
        jobs.join(skill_sets(job_skills.filter(~is_held_out())), "job_id")
    )
    per_skill = labeled_jobs.select(explode("skills").alias("skill_abr")).groupBy(
        "skill_abr"
    )
    priors = cut_lineage(
        per_skill.agg((F.count("*") / max(1, labeled_jobs.count())).alias("share"))
    )
    model = cut_lineage(
        compute_term_skill_weights(
            compute_term_skill_stats(terms, labeled_jobs, priors)
        )
    )

    block = pmod(xxhash64("job_id"), lit(jobs.count() // _JOBS_PER_BLOCK + 1)).alias(
        "block"
    )
    job_ids = collect_list("job_id").alias("jobs")
    term_weights = skew_safe_left_join(
        cut_lineage(terms.groupBy(block, "term").agg(job_ids)),
        model,
        ["term"],
        spread_by=["block"],
    )
    prior_weight = struct("skill_abr", (_FALLBACK_WEIGHT * col("share")).alias("vote"))
    top_priors = (
        priors.orderBy(desc("share"), "skill_abr")
        .limit(count)
        .agg(collect_list(prior_weight))
        .scalar()
    )
    fallback_weights = jobs.groupBy(block).agg(job_ids).withColumn("votes", top_priors)

    scores = top_skill_scores(
        term_weights.drop("term").unionByName(fallback_weights), count
    )
    ranked = top_per_key(scores, ["job_id"], [desc("score"), "skill_abr"], count)
    return ranked.select(
        "job_id", "rank_no", is_held_out().alias("held_out"), "skill_abr"
    )


def posting_skill_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three skills for each job in the postings dataset."""
    texts = read_dataset(spark, data_dir, POSTINGS).select(
        "job_id", "title", "description"
    )
    return suggest_skills(
        ensure_parallelism(texts, texts.columns),
        read_dataset(spark, data_dir, JOB_SKILLS),
    )
