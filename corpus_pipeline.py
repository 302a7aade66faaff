"""Preprocessing pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages but
the last preserve their input columns, including extra ones, and return no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.llm import corpus
from ladderlog.llm.mixing import mix_sources
from ladderlog.llm.pieces import Tokenizer
from ladderlog.llm.secret_scan import redact_secrets
from ladderlog.llm.simhash import drop_near_duplicates
from ladderlog.llm.toxicity import drop_toxic
from ladderlog.session import build_session
from ladderlog.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text counts as empty."""
    return drop_toxic(docs, corpus.fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the text with a placeholder. No rows are dropped."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, using each row up to three times, in shuffled shards."""
    return mix_sources(docs, corpus.build_training_mix_config(docs)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, including repeated rows. Null text yields no ids."""
    encoded = docs.select(
        "doc_id", "source", Tokenizer(spark).encode("text").alias("token_ids")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's `documents` and return the final stage's output.

    Each stage's output is written as Parquet to `output_dir/<stage>` (by default under the shared
    checkpoint directory) and read back, so losing an executor only affects the running stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
