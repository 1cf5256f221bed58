"""From raw documents to token ids: a pipeline of five stages over whole tables.

Each stage takes (session, documents, folder of tables) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last return the columns they
got. Stages accept nulls in any column, repeated rows, repeated ids and empty tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barworks.llm.mixing import mix_sources
from barworks.llm.pieces import encode_pieces
from barworks.llm.pii import fit_personal_data, mask_personal_data
from barworks.llm.queries import TOXIC, documents, toxicity_model
from barworks.llm.simhash import near_duplicates
from barworks.llm.toxicity import score_toxicity
from barworks.session import work_dir


def _row_key(docs: DataFrame) -> Column:
    """128 bits that only equal rows share. A hash skips nulls, so it is told where they are."""
    values = [v for c in docs.columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.concat(*(F.hex(F.xxhash64(F.lit(seed), *values)) for seed in (1, 2)))


def _different(docs: DataFrame) -> DataFrame:
    """Each different row once, as ``_doc`` beside its ``_row``. Copies are put together before the exchange."""
    return docs.groupBy(_row_key(docs).alias("_row")).agg(F.first(F.struct(*(f"`{c}`" for c in docs.columns))).alias("_doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic. Texts without words stay."""
    rows = docs.select(F.struct("*").alias("_doc"), F.col("text"))
    scored = score_toxicity(rows, toxicity_model(spark, tables))
    return scored.where(F.col("p_toxic") < TOXIC).select("_doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates(docs.select("doc_id", "text", _row_key(docs).alias("_row")))
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return _different(docs).join(first.select("first._row"), "_row", "left_semi").select("_doc.*")


def mask_private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return mask_personal_data(docs, fit_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the source mix takes it: up to twice, or not at all."""
    mixed = mix_sources(docs.select("doc_id", "source", "text", _row_key(docs).alias("_row")))
    taken = mixed.groupBy("_row").agg(F.sum("copies").alias("_times")).where("_times > 0")
    times = F.explode(F.sequence(F.lit(1).cast("long"), "_times"))
    return _different(docs).join(taken, "_row").withColumn("_time", times).select("_doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids instead of texts, with the model ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private),
    ("source_mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result.

    Stages are written to a new folder under the session's shared work folder.
    """
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
