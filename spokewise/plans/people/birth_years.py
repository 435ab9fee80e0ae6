"""Derive birth years from ages using a caller-supplied rule.

Wrap a rule ``(age, year) -> birth year`` with ``native``, ``per_batch`` or ``per_value`` from
:mod:`spokewise.functions.rules`. The year is passed explicitly, so results do not depend on the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokewise.functions.rules import ColumnRule, native, per_batch, per_value
from spokewise.functions.scalars import cast_int, random_int
from spokewise.operators.records import extract_json_paths
from spokewise.plans.people.profiles import PERSON_LOG
from spokewise.sources.topics import read_log, scan_log

REPORT_YEAR = 2025

BIRTH_YEAR_RULE = native(lambda age, year: year - age)


def parse_ages(records: DataFrame) -> DataFrame:
    """Extract the age from each person message, along with its partition and offset."""
    return extract_json_paths(
        records, {"age": "msg_value.age"}, {"age": cast_int}
    ).select("partition_no", "msg_offset", "age")


def random_ages(
    spark: SparkSession, num_rows: int, seed: int, min_age: int = 10, max_age: int = 60
) -> DataFrame:
    """Generate ids 0 to ``num_rows - 1``, each with a uniformly random age."""
    return spark.range(num_rows).withColumn(
        "age", random_int(col("id"), min_age, max_age, seed)
    )


def with_birth_year(
    people: DataFrame, year: int, rule: ColumnRule = BIRTH_YEAR_RULE
) -> DataFrame:
    """Add a ``birth_year`` column by applying ``rule`` to ``age``."""
    return people.withColumn("birth_year", rule(col("age"), year))


def birth_year_counts(
    people: DataFrame, year: int, rule: ColumnRule = BIRTH_YEAR_RULE
) -> DataFrame:
    """Count people per birth year, pre-aggregating by age so the rule is evaluated once per distinct age."""
    age_counts = with_birth_year(people.groupBy("age").count(), year, rule)
    return age_counts.groupBy("birth_year").agg(F.sum("count").alias("count"))


def simulate_birth_years(
    spark: SparkSession,
    year: int,
    num_rows: int = 10_000_000,
    seed: int = 0,
    rule: ColumnRule = BIRTH_YEAR_RULE,
) -> DataFrame:
    """Generate ``num_rows`` people with random ages and count them per birth year."""
    return birth_year_counts(random_ages(spark, num_rows, seed), year, rule)


def birth_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth year counts for a synthetic population the same size as the person log."""
    return simulate_birth_years(
        spark, REPORT_YEAR, scan_log(spark, data_dir, PERSON_LOG).count()
    )


def person_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's birth year with a scalar Python rule that takes one age at a time."""
    people = parse_ages(read_log(spark, data_dir, PERSON_LOG))
    return with_birth_year(people, REPORT_YEAR, per_value(lambda age, year: year - age))


def person_birth_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per birth year with a vectorized Python rule that takes a batch of ages."""
    people = parse_ages(read_log(spark, data_dir, PERSON_LOG))
    return birth_year_counts(
        people, REPORT_YEAR, per_batch(lambda ages, year: year - ages)
    )
