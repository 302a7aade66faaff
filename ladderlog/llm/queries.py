"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are `documents` (`doc_id`, `text`, `source`), `labels` (`doc_id`, `toxic`), `embeddings`
(`vec_id`, `embedding`) and `pages` (`page_id`, `url`, `html`).
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.llm import corpus, licenses, quality, secret_scan, simhash, toxicity
from ladderlog.llm.extraction import fit_content_model, extract_main_text
from ladderlog.llm.mixing import plan_mix
from ladderlog.llm.neighbours import nearest_neighbours
from ladderlog.llm.pieces import Tokenizer
from ladderlog.llm.pseudonyms import pseudonymize
from ladderlog.workspace import new_scratch_path

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.ladderlog.pseudonymSecret"
_DEMO_KEY = "a public key, for trial runs only"


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    encoded = Tokenizer(spark).encode_and_verify("text").alias("encoded")
    docs = corpus.documents(spark, data_dir).select("doc_id", encoded)
    return docs.select(
        "doc_id",
        F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.col("encoded.ids").alias("token_ids"),
        "encoded.round_trip",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Held-out labels are excluded from training."""
    score = corpus.fit_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = corpus.documents(spark, data_dir).select(
        "doc_id", corpus.held_out(), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each whose id is divisible by 100."""
    vectors = corpus.table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), count=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the training mix."""
    docs = corpus.documents(spark, data_dir)
    return plan_mix(docs, corpus.build_training_mix_config(docs)).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("draws")).alias("taken"),
        F.array_join(F.col("draws.shard").cast("array<string>"), ",").alias("shards"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in each document. `base` columns cover exact matches of core notices."""
    docs = corpus.documents(spark, data_dir)
    scans = docs.select("doc_id", licenses.scan_licenses("text").alias("scan"))
    matches = F.col("scan.matches")
    core_phrases = [notice.phrase for notice in licenses.CORE_NOTICES]
    base_matches = F.filter(
        matches, lambda m: (m["edits"] == 0) & m["phrase"].isin(core_phrases)
    )
    return scans.select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        licenses.format_labels(base_matches).alias("base_labels"),
        licenses.format_labels(matches).alias("labels"),
        licenses.confidence(matches).alias("score"),
        _format_spans(matches, "label").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secret spans in each document. `base_sha256` covers only matches of known patterns."""
    docs = corpus.documents(spark, data_dir)
    scans = docs.select("doc_id", secret_scan.find_secrets("text").alias("spans"))
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(_format_spans(filter_spans(*known_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether the policy keeps it."""
    base_failed = quality.fails_any(F.col("failures"), quality.CORE_RULES)
    results = quality.apply_policy(
        _materialize_quality_metrics(spark, data_dir)
    ).withColumn("base_failed", base_failed)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words removed by each quality rule alone, per policy."""
    return quality.rule_ablations(_materialize_quality_metrics(spark, data_dir))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(f"anyone can undo these pseudonyms: set {PSEUDONYM_KEY_SETTING}")
    result = pseudonymize("text", (key or _DEMO_KEY).encode()).alias("result")
    return (
        corpus.documents(spark, data_dir)
        .select("doc_id", result)
        .select(
            "doc_id",
            "result.text",
            F.size("result.spans").cast("long").alias("n_replaced"),
            _format_spans(F.col("result.spans"), "kind").alias("spans"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(corpus.documents(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.to_hex("fingerprint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model fitted on the pages with article markup."""
    pages = corpus.table(spark, data_dir, "pages")
    text = extract_main_text("html", fit_content_model(pages)).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.persist_quality_metrics(
        corpus.documents(spark, data_dir), new_scratch_path(spark, "ledger")
    )


def _format_spans(spans: Column, name: str) -> Column:
    """Format spans as comma-separated `name:start:end` entries."""
    items = F.transform(
        spans, lambda span: F.concat_ws(":", span[name], span.start, span.end)
    )
    return F.array_join(items, ",")
