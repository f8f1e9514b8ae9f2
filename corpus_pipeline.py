"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: toxic documents go, exact
copies go, one document of each near-duplicate group stays, secrets are blotted
out, and the rest is packed into token sequences.  Every stage's result is
written as Parquet before the next one reads it, so a stage never repeats the
work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import exact_dedup, packing, secrets, simhash_dedup, toxicity
from cartwheel.llm.storage import stored
from cartwheel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the prediction limit."""
    model = toxicity.corpus_model(spark, sf_dir, docs)
    scored = toxicity.score_texts(docs, model, score_name="_toxicity", predicted_name="_toxic")
    return scored.where("_toxic = 0").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, A-Z in either case; the one with the largest id stays."""
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per near-duplicate group, the one with the smallest id.

    Documents without an id stay, and so do those whose id has another text that is no near copy.
    """
    groups = simhash_dedup.near_duplicates(docs)
    dropped = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def blot_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark and ``n_chars`` brought up to date."""
    clean = secrets.scan_texts(docs, secrets.learn_randomness(secrets.labelled_tokens(docs)), clean_col="text")
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
                                 .cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2048, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", blot_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.lower().replace(" ", "-"))
    return docs
