"""Corpus operators with fixed parameters. Each returns one row per document, read from a directory or a DataFrame."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
    zeroifnull,
)

from crosstally.llm import pii_labelers, secret_scan
from crosstally.llm.alignment import LinkStatistics, align_tokens
from crosstally.llm.chat import format_conversations
from crosstally.llm.chat_digests import read_back
from crosstally.llm.decontamination import find_contamination
from crosstally.llm.fingerprints import (
    EntropyRanks,
    fingerprint,
    fingerprint_similarity,
)
from crosstally.llm.language import fit_language_model, identify_languages
from crosstally.llm.mixing import DataMixture
from crosstally.llm.near_duplicates import find_near_duplicate_clusters
from crosstally.llm.ngram_model import fit_and_score
from crosstally.llm.periodic_runs import find_periodic_runs
from crosstally.llm.pii import find_pii
from crosstally.llm.repeats import remove_repeats
from crosstally.llm.spans import SpanPattern, format_spans
from crosstally.llm.token_counts import count_tokens
from crosstally.llm.vocabularies import get_tokenizer_path
from crosstally.sources.files import ParquetTables

CONTEXT_TOKENS = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["documents"]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of the base spans."""
    return _span_report(
        find_pii(documents(spark, data_dir)), "pii", pii_labelers.BASE_PATTERNS
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with per-kind counts and a digest of the fixed-pattern matches."""
    return _span_report(
        secret_scan.find_secrets(documents(spark, data_dir)),
        "secrets",
        secret_scan.BASE_SHAPES,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-grams seen in earlier documents, and report word counts and a digest of the remaining words."""
    deduped = remove_repeats(documents(spark, data_dir), min_words=50)
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_sha256("kept_text").alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM placed),
judged AS (SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        documents(spark, data_dir), get_tokenizer_path("word_bpe_49k.json")
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    return find_contamination(
        documents(spark, data_dir), ParquetTables(spark, data_dir)["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWER_CASED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_SQL = f"""
WITH split AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
wanted AS (
    SELECT item, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
offered AS (
    SELECT doc_id, width, unnest(starts) AS start, unnest([words[i : i + width - 1] FOR i IN starts]) AS run
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM split, (SELECT DISTINCT width FROM items))),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list(DISTINCT item ORDER BY item) AS found
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM offered JOIN wanted USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""


def build_standard_mixture(docs: DataFrame) -> DataMixture:
    """Build a mixture 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return DataMixture(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mixture takes from each document, with its source's size and target."""
    return build_standard_mixture(documents(spark, data_dir)).shares()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles, and flag the one kept from each cluster."""
    return find_near_duplicate_clusters(
        documents(spark, data_dir), shingle_words=3, similarity=0.85
    ).drop("text_hash")


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, partner FROM reached r JOIN links ON links.doc_id = other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
"""


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def edit_report(docs: DataFrame, rarity: EntropyRanks) -> DataFrame:
    """Report the fingerprint similarity of each ``text`` to ``edited_text`` and, as a baseline, to ``next_text``."""
    versions = {
        f"{prefix}fingerprint": col(f"{prefix}text")
        for prefix in ("", "edited_", "next_")
    }
    return docs.withColumns(
        {name: fingerprint(text, rarity) for name, text in versions.items()}
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        F.hex("fingerprint").alias("fingerprint"),
        F.hex("edited_fingerprint").alias("edited_fingerprint"),
        fingerprint_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(col("fingerprint"), col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Report counts and digests of each conversation's turns and masked text, using only the formatted output."""
    return read_back(
        format_conversations(turns, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model. A tenth of them are ``held_out`` from training."""
    held_out = _assign_fold(10).eqNullSafe(0)
    model, scores = fit_and_score(
        documents(spark, data_dir), learn_from=~held_out, order=3
    )
    extra_columns = {
        "held_out": held_out,
        "train_tokens": lit(model.parameters.train_tokens).cast("long"),
    }
    return scores.withColumns(extra_columns).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report link frequency statistics."""
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    tokenizer_paths = get_tokenizer_path("byte_bpe_50k.json"), get_tokenizer_path(
        "piece_bpe_32k.model"
    )
    aligned = align_tokens(
        documents(spark, data_dir),
        *tokenizer_paths,
        outputs=[*count_columns, "groups", "id_pairs"],
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    link_stats = LinkStatistics(
        aligned.select("doc_id", *count_columns, digest, "id_pairs")
    ).documents()
    return link_stats.select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, longest run (first on ties), and digests of the runs and collapsed text."""
    with_runs = find_periodic_runs(docs, min_repeats=4, min_words=6)
    longest = expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return with_runs.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _words_sha256("collapsed_text").alias("collapsed_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _words_sha256(text: str) -> Column:
    """Return the SHA-256 digest of a text's words joined by single spaces. Null text is treated as empty."""
    normalized = trim(regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return sha2(coalesce(normalized, lit("")), 256)


def _span_report(
    docs: DataFrame, spans_column: str, patterns: Sequence[SpanPattern]
) -> DataFrame:
    base = F.filter(spans_column, lambda span: span.is_base)
    counts = {
        f"n_{p.kind}": size(base) - size(array_remove(base["kind"], p.kind))
        for p in patterns
    }
    return docs.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(col(spans_column)).alias("spans"),
    )
