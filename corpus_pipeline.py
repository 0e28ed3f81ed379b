"""A corpus from raw documents to training tokens, in stages.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps, with
the same columns; the last returns their tokens. ``run`` writes every stage's result to the
shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_pairs, mixing, personal_data, simhash, toxicity
from salesmart.session import state_root


def _free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has."""
    return "_" * (1 + max(map(len, docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Null and empty texts are kept."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    score = _free_name(docs)
    return toxicity.score_documents(docs, labels, into=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the first in the table.

    Texts decide, not ids: rows that repeat an id stay if their texts differ, and copies go
    whatever their ids. All null and blank texts are copies of each other."""
    state_root(spark)
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")).checkpoint()
    groups = simhash.near_duplicates(rows.select(F.col("place").alias("doc_id"), "row.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("place"))
    return rows.join(first, "place", "left_semi").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind. Null texts stay null."""
    spans = _free_name(docs)
    return personal_data.with_spans(docs, spans, redact=True).drop(spans).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that all sources weigh the same, in shuffled order.

    Null is a source of its own. How often a document is repeated is drawn, so some go."""
    return mixing.mix_sources(docs).drop("copy")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, in its place in the mixture. A null text has none."""
    tokens = byte_pairs.encode_texts(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    folder = f"{state_root(spark)}/llm/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
