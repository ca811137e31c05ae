"""The operators applied to a folder of corpus tables, with production settings.

Every function takes a session and the folder that holds ``documents.parquet``
and the other tables, and reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilstack.llm.clustering import cluster_vectors
from perilstack.llm.contamination import find_contamination
from perilstack.llm.labelled import id_hash
from perilstack.llm.language import detect_languages
from perilstack.llm.licenses import find_licenses
from perilstack.llm.mixing import mixing_rates
from perilstack.llm.near_duplicates import near_duplicate_classes
from perilstack.llm.packing import pack_documents
from perilstack.llm.passages import repeated_paragraphs
from perilstack.llm.quality import GOOD_FROM, score_quality
from perilstack.llm.repeats import remove_repeats
from perilstack.llm.topk import exact_top_k, scaled_to_integers
from perilstack.llm.toxicity import TOXIC_FROM, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _with_fold(scores: DataFrame, folds: int, held: int, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(id_hash() % folds == held, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *[c for c in scores.columns if c not in ("doc_id", "score")])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    scores = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                           id_hash() % 5 != 0)
    return _with_fold(scores, 5, 0, GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring."""
    scores = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                            id_hash() % 4 != 2)
    return _with_fold(scores, 4, 2, TOXIC_FROM)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by integer inner product."""
    vectors = scaled_to_integers(_table(spark, folder, "embeddings"))
    return exact_top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page."""
    return detect_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, up to a few edits."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes seen earlier."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
                    "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages meet their target shares."""
    return mixing_rates(_table(spark, folder, "documents"))


def repeated_paragraph_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that has an earlier one like it."""
    return repeated_paragraphs(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 token ids.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = pack_documents(_table(spark, folder, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all embeddings; hashes of the ids choose the first centroids."""
    vectors = scaled_to_integers(_table(spark, folder, "embeddings"))
    first = (vectors.where((F.size("vector") == 64) & F.col("vec_id").isNotNull())
             .select("vector", F.sha2(F.concat(F.lit("2:"), "vec_id"), 256).alias("number"))
             .orderBy("number", "vector").limit(40))
    return (cluster_vectors(vectors, 64, first, rounds=5)
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
                    .alias("centroid_sha256")))
