"""From raw documents to packed training sequences, in stages that each read what the stage before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the columns of
``docs``, so stages can be left out or rearranged. ``run`` writes each stage's result to the shared checkpoint folder
and reads it back, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxsurv.llm import language_id, toxicity
from toxsurv.llm.bpe import rank_file
from toxsurv.llm.common import saved, split_by_hash
from toxsurv.llm.jaccard_join import jaccard_groups
from toxsurv.llm.packing import pack_documents
from toxsurv.llm.personal_data import redact
from toxsurv.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the ``labels`` table, finds toxic (score 0.5 or more)."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = toxicity.train_toxicity(toxicity.training_rows(docs, labels))
    return _where(docs, toxicity.toxicity_score(docs, model)("text") < 0.5)


def drop_unreadable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents in no language: those without text or without letters, which are ``und`` with a score.

    No other prediction and no low score rejects a document, since short texts and languages without labels score as low
    as noise does. In a corpus without any labels all readable documents stay.
    """
    model = language_id.train_language(language_id.training_rows(docs))
    found = language_id.predict_language(docs, model)("text")
    return _where(docs, (found["lang"] != language_id.UNDETERMINED) | found["score"].isNull())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    A document without an id stays only if no other of its group has one. Of several rows that qualify, one stays. Rows
    that share an id but not their text are different documents.
    """
    key, keep = f"_{uuid.uuid4().hex}", f"_{uuid.uuid4().hex}"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = saved(jaccard_groups(keyed, id_col=key).where("n_shingles > 0").select(key, "component_id"))
    several = groups.groupBy("component_id").agg(F.count("*").alias("rows")).where("rows > 1").select("component_id")
    members = saved(groups.join(several, "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).getField(key)
    kept = members.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias(key)).select(key, F.lit(True).alias(keep))
    judged = saved(members.select(key).join(kept, key, "left").select(key, F.coalesce(keep, F.lit(False)).alias(keep)))
    # Only documents with near duplicates are moved. Rows that equal a kept one in id and text share its key; one stays.
    grouped, alone = split_by_hash(keyed, F.col(key), judged.select(key))
    grouped = grouped.join(judged, key, "left").where(F.coalesce(keep, F.lit(True)))
    copy = F.when(F.col(keep).isNull(), F.monotonically_increasing_id())
    grouped = grouped.withColumn(keep, copy).dropDuplicates([key, keep])
    return grouped.drop(key, keep).unionByName(alone.drop(key))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace email and IP addresses, card and phone numbers by the name of their kind."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048: one row for each piece of a document."""
    return pack_documents(docs, rank_file(name="byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def _where(docs: DataFrame, condition) -> DataFrame:
    """Filter by a Python function's result, which Spark computes once as a column of its own."""
    name = f"_{uuid.uuid4().hex}"
    return docs.withColumn(name, condition).where(F.col(name)).drop(name)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; their results stay in a new folder under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
