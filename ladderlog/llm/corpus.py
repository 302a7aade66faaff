"""Corpus table readers and production settings shared by the queries and the pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlog.llm.mixing import MixConfig
from ladderlog.llm.toxicity import ToxicityModel, fit_toxicity

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Number of folds of labelled documents. One is held out from training to measure accuracy.
FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def held_out() -> Column:
    """Check whether a row's `doc_id` is in the held-out fold; false for a null ID."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0).alias("held_out")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the corpus labels, excluding the held-out fold."""
    training_labels = table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(documents(spark, data_dir), training_labels)


def build_training_mix_config(docs: DataFrame) -> MixConfig:
    """Configure a mix the size of `docs` over all sources, sorted by code point with null last."""
    sources = [source for (source,) in docs.select("source").distinct().collect()]
    sources.sort(key=lambda source: (source is None, source))
    return MixConfig(dict(zip(sources, cycle(SOURCE_WEIGHTS))))
