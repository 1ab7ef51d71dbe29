"""The operators of this subpackage applied to the tables of a corpus folder.

Each function takes the session and a folder that holds ``documents``, ``embeddings``, ``pages``,
``benchmark``, ``labels`` and ``conversations`` as Parquet, reads the whole table it is for and
returns a compact, comparable result: ids, counts, digests and decisions.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import (bpe, chat_perspectives, decontamination, importance, jaccard_join, language_id, nearest,
                           quality, sharding, toxicity, url_rules, warc)
from citypulse.sources.tables import table_path
from citypulse.sources.workspace import shared_dir

URL_RULES = (url_rules.Rule("block", "net"), url_rules.Rule("allow", "example.net", "/en/"),
             url_rules.Rule("block", "example.com", "/de/"), url_rules.Rule("allow", "org", "/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_config(path: str | None = None) -> str:
    """The content of a tokenizer file; by default of the word BPE in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, words inside benchmark passages, and the items these come from."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    found = bpe.tokenize(_table(spark, folder, "documents"), tokenizer_config(tokenizer), decoded=True)
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into 16 shards of nearly equal bytes, equal texts side by side, and tell what each holds."""
    written = sharding.write_shards(_table(spark, folder, "documents"), f"{shared_dir(spark)}/shards/{uuid.uuid4().hex}",
                                    shards=16)
    return written.select(
        "doc_id", *sharding.size_and_checksum(), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth, by inner product."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share nine tenths of their three-word shingles."""
    return jaccard_join.find_groups(_table(spark, folder, "documents"), words=3, percent=90)


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).cast("int")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds; the third is held out."""
    docs = _table(spark, folder, "documents")
    trees = language_id.train(docs.where(_fold(4) != 2))
    found = language_id.identify(docs.withColumn("held_out", _fold(4) == 2), trees, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two of three folds; the second is held out."""
    docs = _table(spark, folder, "documents")
    index = toxicity.fit(docs, _table(spark, folder, "labels").where(_fold(3) != 1))
    found = toxicity.score_documents(docs.withColumn("held_out", _fold(3) == 1), index, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "evidence")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: what the quality rules count in it, and whether they keep it."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how much it looks like the benchmark, and its rank if it is drawn."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every page: host, path, the longest rule that fits its URL and whether it may be used."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once for each of its speakers, rendered with training masks."""
    return chat_perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives, read them back and tell what each record holds."""
    records = warc.mark_revisits(_table(spark, folder, "pages"))
    archives = warc.write_archives(records, warc.new_archive_folder(spark))
    return warc.read_archives(archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
