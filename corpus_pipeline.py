"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py /data /lake/pieces

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full
output of the previous stage. All stages except the last return the columns of ``documents``.

The first stage filters out null and empty texts, and the second deduplicates rows. Ids, languages and
sources may be null, texts may be of any length, and empty input produces empty output. Extra columns pass
through unchanged, regardless of name, until the packing stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from spokewise.llm.decontamination import drop_contaminated
from spokewise.llm.near_duplicates import drop_near_duplicates
from spokewise.llm.packing import pack_documents, with_checksums
from spokewise.llm.quality import apply_quality_rules
from spokewise.llm.surrogates import get_secret_key, replace_personal_data
from spokewise.operators.layout import cut_lineage
from spokewise.session import session_builder
from spokewise.sources.tables import read_dataset


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may filter rows, updating ``text`` and ``n_chars`` and preserving other columns."""
    result_df = operator(
        docs.select(
            "doc_id",
            "text",
            "source",
            struct("*").withField("text", lit("")).alias("row"),
        )
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return result_df.select(updated_row.alias("row")).select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return _apply_text_operator(docs, lambda df: apply_quality_rules(df).filter("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` dataset."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (names, addresses and numbers) with surrogate values."""
    return _apply_text_operator(
        docs, lambda df: replace_personal_data(df, get_secret_key(spark))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet dataset for the packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus_pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
