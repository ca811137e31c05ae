"""A training corpus from raw documents, in five stages.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next reads it, so a lost executor or a restart costs one stage
at most.  All stages but the last return the columns of ``documents``; the last
adds how often to use each document.

Defined cases: rows that repeat a ``doc_id`` and text become one; NULL and empty texts
are judged like others; a row with a NULL ``doc_id`` is judged by its own text alone, so
the stages that compare documents keep it; further columns are carried along under any
name, but for ``rate`` and ``copies``, which the last stage sets; empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilstack.llm.contamination import find_contamination
from perilstack.llm.labelled import id_hash
from perilstack.llm.mixing import mixing_rates
from perilstack.llm.near_duplicates import near_duplicate_classes
from perilstack.llm.quality import keep_good
from perilstack.llm.repeats import remove_repeats
from perilstack.session import scratch_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines mostly read well."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), id_hash() % 5 != 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    copies = near_duplicate_classes(docs).where("not is_kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes seen earlier; texts with nothing left go."""
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept")), "�", ""))
    rest = remove_repeats(docs.select("doc_id", "text", F.struct(docs.columns).alias("row")))
    cut = F.col("n_spans") > 0
    new = {"text": F.when(cut, text).otherwise(F.col("text"))}
    new["n_chars"] = F.when(cut, F.length(new["text"]).cast("long")).otherwise(F.col("row.n_chars"))
    return (rest.where(~cut | (F.length("kept") > 0))
            .select(*[new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``rate`` and the whole number of ``copies`` to use."""
    rates = (mixing_rates(docs).groupBy("doc_id")
             .agg(F.max("rate").alias("rate"), F.max("copies").alias("copies")))
    return (docs.drop("rate", "copies").join(rates, "doc_id", "left")
            .withColumns({"rate": F.coalesce("rate", F.lit(1.0)), "copies": F.coalesce("copies", F.lit(1))}))


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
