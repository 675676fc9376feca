"""The operations bound to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import bpe, filter_audit, main_text, mixing, near_text, near_vectors, packing, quality, source_terms
from feedrank.llm import token_files, top_products, toxicity, url_rules
from feedrank.llm.joins import small_side
from feedrank.llm.labels import fit_on, held_out, labelled_sample
from feedrank.session import new_work_dir

WORD_BPE = "word_bpe_49k.json"
QUALITY_ROWS = 4000    # labelled rows of each class that the quality model is fitted on, at most
TOXICITY_ROWS = 6000   # the same for the toxicity model
GOOD_FROM = 0.7
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, with the one that stays."""
    return (near_text.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)
            .withColumnRenamed("id", "doc_id"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of the decoded text."""
    coded = bpe.encode_texts(_table(spark, folder, "documents"), bpe.tokenizer_json(WORD_BPE))
    return coded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, against its source's target."""
    return (mixing.mix_sources(_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of each document's ids, as read back from the written token files."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, bpe.tokenizer_json(WORD_BPE), end_id=1)
    return (token_files.read_token_files(spark, path)
            .select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a data folder, fitted on its labelled documents outside the held-out quarter."""
    return fit_on(labelled_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "quality", QUALITY_ROWS), quality.fit_quality)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model of a data folder, fitted on its labelled documents outside the held-out quarter."""
    return fit_on(labelled_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "toxic", TOXICITY_ROWS), toxicity.fit_toxicity)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of good quality."""
    scored = quality.score_quality(_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be toxic, with the sentences that make it so."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest whole-number inner product for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    found = top_products.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, with the one that stays."""
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.95).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = _table(spark, folder, "pages")
    found = main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("id"), "html"), id_col="id")
    return found.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    packed = packing.pack_texts(_table(spark, folder, "documents"), bpe.tokenizer_json(WORD_BPE), end_id=1, width=2048)
    return packed.select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source in every order they can run in."""
    labels = _table(spark, folder, "labels").where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.text_filters(_table(spark, folder, "documents")).join(small_side(labels), "id", "left")
    return filter_audit.filter_interactions(rows, ["A", "B", "C", "D", "E"], ["good", "toxic"])


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in wording, and by which terms."""
    return source_terms.source_divergence(_table(spark, folder, "documents"))
