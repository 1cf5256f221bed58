"""Jobs over a folder of tables that apply this package's operators to whole tables.

Each takes the session and the folder, and returns digests that can be compared between runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from barworks.llm.lexical import ranked_search
from barworks.llm.mixing import mix_sources
from barworks.llm.pieces import encode_pieces
from barworks.llm.pii import find_personal_data, fit_personal_data
from barworks.llm.quality import judge_quality
from barworks.llm.recompression import remove_repeated_passages
from barworks.llm.simhash import near_duplicates
from barworks.llm.suffix_dedup import remove_repeated_bytes
from barworks.llm.topk import exact_top_k
from barworks.llm.toxicity import ChainModel, fit_chain, score_toxicity
from barworks.llm.warc import read_warc, write_warc
from barworks.session import table_path, work_dir

#: Probability from which a document counts as toxic.
TOXIC = 0.4


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document: word triples, at most two differing bits."""
    return near_duplicates(documents(spark, tables).select("doc_id", "text")).select("doc_id", "fingerprint", "component_id")


def toxicity_model(spark: SparkSession, tables: str) -> ChainModel:
    """The chain fitted on the folder's labels: low quality first, then toxicity."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(documents(spark, tables), labels, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity probability and verdict of every document."""
    scored = score_toxicity(documents(spark, tables).select("doc_id", "text"), toxicity_model(spark, tables))
    return scored.withColumn("toxic", F.col("p_toxic") >= TOXIC)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(documents(spark, tables).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(documents(spark, tables).select("doc_id", "text"))


def piece_ids(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives the text back.

    Without ``model_path`` the model ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR is used.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(documents(spark, tables).select("doc_id", "text"), path)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best-scored other vectors for each fiftieth vector."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return exact_top_k(vectors.select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = documents(spark, tables).select("doc_id", "text")
    found = find_personal_data(docs, fit_personal_data(docs))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        F.sha2(text("base_spans"), 256).alias("base_sha256"), text("all_spans").alias("spans"),
    )


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere too."""
    cut = remove_repeated_passages(documents(spark, tables).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def without_earlier_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    cut = remove_repeated_bytes(documents(spark, tables).select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty best documents for the text of each benchmark item."""
    items = spark.read.parquet(table_path(tables, "benchmark")).select("item_id", "text")
    return ranked_search(documents(spark, tables).select("doc_id", "text"), items)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What WARC archives of all pages say about each page after they were written and read back.

    The digest of a response is taken from its payload, that of a revisit from its header.
    """
    folder = f"{work_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(spark.read.parquet(table_path(tables, "pages")).select("page_id", "url", "html"), folder)
    page = lambda name: F.try_element_at(F.split(name, "urn:page:"), F.lit(2)).cast("long")
    return read_warc(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
