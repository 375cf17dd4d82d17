"""The corpus jobs applied to a folder of tables (``<folder>/<name>.parquet``), with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxsurv.llm import language_id, toxicity
from toxsurv.llm.bpe import bpe_decode, bpe_encode, rank_file
from toxsurv.llm.embedding_dedup import embedding_groups
from toxsurv.llm.html_text import main_text
from toxsurv.llm.jaccard_join import jaccard_groups
from toxsurv.llm.language_id import predict_language, train_language
from toxsurv.llm.packing import pack_documents
from toxsurv.llm.personal_data import KINDS, personal_spans
from toxsurv.llm.phrases import collocations
from toxsurv.llm.sharding import shard_documents
from toxsurv.llm.token_files import read_token_files, word_tokenizer, write_token_files
from toxsurv.llm.toxicity import toxicity_score, train_toxicity
from toxsurv.llm.vector_graph import nearest_by_inner_product
from toxsurv.llm.whitening import whitened_vectors
from toxsurv.session import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by exact Jaccard similarity of their word shingles."""
    return jaccard_groups(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on eight shards of equal weight by their key, with the shard each would have on nine."""
    return shard_documents(_table(spark, data_dir, "documents"), weights=[1.0] * 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = rank_file()
    coded = _table(spark, data_dir, "documents").select("doc_id", bpe_encode(ranks)("text").alias("ids"))
    both = coded.select("doc_id", "ids", bpe_decode(ranks)("ids").alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum for each piece."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), rank_file(name="byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the classifier learns from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    learned = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    score = toxicity_score(docs, train_toxicity(toxicity.training_rows(docs, learned)))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the classifier learns from the documents outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = train_language(language_id.training_rows(docs.where(_fold(4) != 2)))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), predict_language(docs, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return embedding_groups(_table(spark, data_dir, "embeddings"))


def main_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text()("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    return nearest_by_inner_product(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, as counts for each kind and as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    found = personal_spans(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["found_by"] == "pattern")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return each.select(
        F.col("id").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words in each language that hold together best."""
    return collocations(_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded into token files and read back, with a checksum of each one's ids."""
    folder = f"{checkpoint_dir(spark)}/token-files/{uuid.uuid4().hex}"
    index = write_token_files(_table(spark, data_dir, "documents"), word_tokenizer(), folder)
    return read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whitened along the eight directions in which they vary most."""
    return whitened_vectors(_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
