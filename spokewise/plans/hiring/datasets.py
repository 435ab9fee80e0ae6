"""Schemas and shared helpers for the hiring datasets.

None of the datasets has a reliable primary key: ids may be null, and both ids and entire rows may be duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spokewise.operators.relational import in_ignore_case

POSTINGS = "postings"
JOB_SKILLS = "job_skills"
COMPANIES = "companies"
POSTING_EXPORT = "posting_csv"
COMPANY_EXPORT = "company_csv"

# Schemas of the two exports, in CSV field order.
COMPANY_SCHEMA = (
    "company_id string, name string, description string, company_size int, state string, "
    "country string, city string, zip_code string, address string, url string"
)
POSTING_SCHEMA = (
    "job_id bigint, company_name string, title string, description string, max_salary bigint, "
    "pay_period string, location string, company_id bigint, views bigint, med_salary bigint, "
    "min_salary bigint, formatted_work_type string, applies bigint, original_listed_time timestamp, "
    "remote_allowed string, job_posting_url string, application_url string, application_type string, "
    "expiry string, closed_time timestamp, formatted_experience_level string, skills_desc string, "
    "listed_time timestamp, posting_domain string, sponsored bigint, work_type string, currency string, "
    "compensation_type string"
)

# Work type codes that mean full-time, matched case-insensitively.
FULL_TIME_CODES = ("FULL-TIME", "FULL_TIME")

_HOLDOUT_MODULUS = 5


def is_full_time() -> Column:
    """Return whether a posting's work type is full-time."""
    return in_ignore_case("work_type", FULL_TIME_CODES)


def company_key() -> Column:
    """Cast ``company_id`` to a string join key. Postings store it as a number, so only its plain decimal form matches."""
    return col("company_id").cast("string").alias("company_key")


def distinct_skills(job_skills: DataFrame) -> DataFrame:
    """Return the distinct non-null (job, skill) pairs."""
    return job_skills.select("job_id", "skill_abr").dropna().distinct()


def is_held_out() -> Column:
    """Return whether a job is in the 20% holdout set, which is used for evaluation and never for training."""
    return col("job_id") % _HOLDOUT_MODULUS == 0
