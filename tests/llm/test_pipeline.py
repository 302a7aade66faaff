"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from ladderlog.llm import corpus
from ladderlog.llm.pieces import Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, prose, stored, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run_pipeline_stages(spark, docs_df, labels_df, data_dir) -> dict:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    outputs = {
        name: spark.read.parquet(str(data_dir / "out" / name)) for name in STAGE_NAMES
    }
    return {"input": docs_df, **outputs}


@pytest.fixture(scope="module")
def stages(spark, season_dir, tmp_path_factory) -> dict:
    edge_cases = [
        (10_000 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)])
    ]
    edge_cases += [(None, prose(2, 50), "src1"), (20_000, prose(3, 50), "src1")] * 2
    edge_cases_df = make_df(
        spark, "doc_id bigint, text string, source string", edge_cases
    )
    docs_df = corpus.documents(spark, season_dir).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    labels_df = corpus.table(spark, season_dir, "labels")
    return run_pipeline_stages(
        spark,
        with_conflicting_columns(docs_df),
        labels_df,
        tmp_path_factory.mktemp("corpus"),
    )


def count_texts(df) -> Counter:
    return Counter(collect_sorted_rows(df, "doc_id", "text"))


def test_all_stages_except_last_preserve_schema(stages):
    assert all(
        stages[name].dtypes == stages["input"].dtypes for name in STAGE_NAMES[:-1]
    )


def test_filters_out_toxic_documents(stages, season_dir):
    retained_ids = {doc_id for doc_id, _ in count_texts(stages["toxicity"])}
    labels = stored(season_dir, "labels")
    outcomes = Counter((row["toxic"], row["doc_id"] in retained_ids) for row in labels)
    assert outcomes[1, False] > 5 * outcomes[1, True]
    assert outcomes[0, True] > 100 * outcomes[0, False]


def test_deduplicates_documents(stages):
    before = count_texts(stages["toxicity"])
    after = count_texts(stages["near_duplicates"])
    assert after < before and len({text for _, text in after}) == after.total()
    assert after.total() > 0.85 * before.total()


def test_redacts_secrets_without_dropping_documents(stages):
    before = count_texts(stages["near_duplicates"])
    after = count_texts(stages["secrets"])
    secret_pattern = re.compile(r"AKIA\w{16}|[0-9a-f]{24}|password=\w")
    rows_with_secrets = {row for row in before if secret_pattern.search(row[1] or "")}
    assert (
        rows_with_secrets
        and set(before - after) == rows_with_secrets
        and after.total() == before.total()
    )
    assert not any(secret_pattern.search(text or "") for _, text in after)


def test_mixing_upsamples_and_downsamples_documents(stages):
    before = count_texts(stages["secrets"])
    after = count_texts(stages["mixing"])

    def count_words(text_counts: Counter) -> int:
        return sum(len((text or "").split()) for _, text in text_counts.elements())

    assert set(after) < set(before) and 1 < max(after.values()) <= 3
    assert count_words(after) == pytest.approx(count_words(before), rel=0.1)


def test_token_ids_decode_to_mixing_output(spark, stages):
    decoded_df = stages["sentencepiece"].withColumn(
        "text", Tokenizer(spark).decode("token_ids")
    )
    assert count_texts(decoded_df) == count_texts(stages["mixing"].fillna({"text": ""}))


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    empty_dfs = (
        corpus.table(spark, small_dir, name).limit(0)
        for name in ("documents", "labels")
    )
    assert all(
        df.isEmpty() for df in run_pipeline_stages(spark, *empty_dfs, tmp_path).values()
    )
