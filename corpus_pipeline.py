"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  :func:`run`
writes a stage's result as Parquet below the shared checkpoint folder and gives
the next stage what it reads back.

Stages decide on rows, not on ids: rows without an id or with a repeated one are
kept or dropped each by its own text.  Null texts count as empty.  An empty table
passes through all stages, and further columns keep their values, whatever
their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import bpe, jobs, mixing, near_text, quality, toxicity
from feedrank.llm.joins import small_side
from feedrank.session import cut_lineage, release


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, written once so that every later read finds the same numbers; and that column's name."""
    row = free_name(docs, "row")
    return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects; an empty text is scored like any other."""
    return docs.where(quality.quality_of(spark, F.col("text"), jobs.quality_model(spark, sf_dir)) >= jobs.GOOD_FROM)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a sentence that the toxicity model finds offensive; an empty text has none and stays."""
    return docs.where(toxicity.toxicity_of(spark, F.col("text"), jobs.toxicity_model(spark, sf_dir))["score"] < jobs.TOXIC_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows loaded twice are copies, also if they have the same id or none.
    Documents without words are no copies of each other and stay.
    """
    rows, row = numbered(docs)
    dropped = cut_lineage(near_text.near_duplicates(rows, id_col=row).where("not kept").select(F.col("id").alias(row)), "dropped")
    return rows.join(small_side(dropped), row, "left_anti").drop(row)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    Copies belong to rows, so documents without an id or with a repeated one count like all others.
    """
    rows, row = numbered(docs)
    times = free_name(rows, "times")
    mixed = mixing.mix_sources(rows.select(F.struct("doc_id", row).alias("key"), "text", "source"), id_col="key")
    copies = cut_lineage(mixed.where("copies > 0").select(F.col(f"id.{row}").alias(row), F.col("copies").alias(times)), "copies")
    return (rows.join(small_side(copies), row)
            .withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), times))).drop(row, times))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that the mix takes, a row for each time it takes it; an empty text has none."""
    return (bpe.encode_texts(docs, bpe.tokenizer_json(jobs.WORD_BPE))
            .select(F.col("id").alias("doc_id"), "n_tokens", "ids"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, cut_lineage(stage(spark, docs, sf_dir), name)
        release(before)
    return docs
