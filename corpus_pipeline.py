"""Text corpus pipeline: from raw documents to a clean, mixed training set.

Each stage takes the session, the documents that the stage before kept, and the folder with the
side tables (labels, benchmark), and returns documents. Between stages the documents are written as
Parquet, so a stage that fails is repeated from there.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.decontaminate import drop_contaminated
from tickline.llm.frames import packed
from tickline.llm.quality import quality_score, train_quality
from tickline.llm.secrets import default_forest, redact
from tickline.llm.simhash import drop_near_duplicates
from tickline.llm.source_mix import mix_sources
from tickline.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly good, as the labelled ones teach."""
    field = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(field) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` set anew where that changed it."""
    masked = packed(docs, redact(default_forest(spark)).alias("masked"))
    changed = ~F.col("masked").eqNullSafe(F.col("row.text"))
    n_chars = F.when(changed, F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))
    return masked.select(F.col("row").withField("n_chars", n_chars).withField("text", F.col("masked")).alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", mask_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in ``folder`` through all stages; results stand in the shared checkpoint folder."""
    work = posixpath.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(target := posixpath.join(work, str(n)))
        docs = spark.read.parquet(target)
    return docs
