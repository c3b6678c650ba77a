"""Five-stage pipeline that turns raw documents into a training mix. Part of ``crosstally.llm``.

Each stage consumes the full output of the previous one, and all but the last preserve the input schema. Null and
empty texts are dropped in the first stage; later stages pass them through, except for the mix, which finds no words
to sample in them. Every stage accepts an empty table and reads long texts without truncation. Duplicate rows are
removed in the second stage. Extra columns are preserved, except that the mix overwrites ``epoch`` and ``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosstally.llm.decontamination import drop_contaminated
from crosstally.llm.language import drop_unidentified, fit_language_model
from crosstally.llm.near_duplicates import drop_near_duplicates
from crosstally.llm.queries import documents, build_standard_mixture
from crosstally.llm.secret_scan import redact_secrets
from crosstally.llm.tables import IntermediateTables, store
from crosstally.sources.files import ParquetTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language ID model trained on their own ``lang`` labels.

    If there are no labels, only texts without letters are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest ID."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content comes from the benchmark."""
    return drop_contaminated(docs, ParquetTables(spark, sf_dir)["benchmark"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training stream: one row per document occurrence, with its ``epoch`` and ``position``."""
    return build_standard_mixture(docs).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``.

    Each result is written as Parquet to shared scratch space, and freed once the next one is written.
    """
    docs, (*intermediate_stages, (last_name, last_stage)) = (
        documents(spark, sf_dir),
        STAGES,
    )
    with IntermediateTables() as previous_tables:
        for name, stage in intermediate_stages:
            with IntermediateTables() as current_tables:
                docs = current_tables.store(stage(spark, docs, sf_dir), name)
                previous_tables.close()
                previous_tables.push(current_tables.pop_all())
        return store(last_stage(spark, docs, sf_dir), last_name)
