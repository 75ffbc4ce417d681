"""Exact text deduplication against a persistent index of digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, joined to the index with a sort-merge anti-join that reads
the index bucket by bucket without shuffling it, and the digests not seen
before are appended.  Everything runs as built-in Spark expressions.

Two texts are equal when they are the same after removing ASCII white space.
A NULL text counts as empty.  Within a batch the longest original text stays,
then the smallest id (NULL ids last); of fully repeated rows exactly one stays.
A text that an earlier batch brought in keeps its earlier document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import free_name, stage, with_row_key
from ledgerline.session import fresh_dir


def open_index(spark: SparkSession, table: str, location: str | None = None, buckets: int = 64) -> str:
    """Create the digest index ``table`` unless the catalog has it, and return its name.

    The catalog keeps the bucket count, so ``buckets`` matters only for a new
    index.  Pick it so that one bucket's digests fit in a task.
    """
    place = f"LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS {place}"
    )
    return table


def text_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None
) -> DataFrame:
    """``(row, doc_id, n_chars, digest)`` per document; ``row`` tells repeated rows apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.sha2(F.regexp_replace(text, "[ \\t-\\r]+", ""), 256).alias("digest"),
    )


def dedup_against_index(
    docs: DataFrame,
    index: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Decide which documents of a batch stay, and add their digests to ``index``.

    Returns one row per document: ``row, doc_id, keep_id, group_size, kept,
    text_sha256``.  ``row`` is ``row_col``, a unique number per row, where given.
    The index marks each digest with the ``batch`` that brought it in, so the
    same batch run again gives the same decisions, while the same texts in
    another batch, with or without ids, are copies.  A batch without a name is
    known by its rows: give names where two deliveries may be wholly alike.
    """
    spark = docs.sparkSession
    digests = stage(text_digests(docs, id_col, text_col, row_col), "digests")
    if batch is None:
        rows = F.xxhash64("digest", "doc_id", "n_chars").cast("decimal(20,0)")
        batch = str(digests.agg(F.sum(rows)).first()[0])
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = stage(
        digests.groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", "group_size", F.col("best.doc_id").alias("best_id"), F.col("best.row").alias("best_row")),
        "digest-groups",
    )
    unseen = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    unseen.select("digest", F.col("best_id").alias("keep_id"), F.lit(batch).alias("batch")).write.insertInto(index)

    keepers = stage(groups.join(spark.table(index).hint("merge"), "digest"), "keepers")
    return digests.join(keepers, "digest").select(
        "row",
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("row") == F.col("best_row")) & (F.col("batch") == F.lit(batch))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def new_index(spark: SparkSession) -> str:
    """A fresh, empty index beside the job's other intermediate tables."""
    return open_index(spark, f"text_digests_{uuid.uuid4().hex}", fresh_dir(spark, "digest-index"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table, one row per document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return dedup_against_index(docs, new_index(spark)).drop("row")


def drop_exact_duplicates(
    docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", number_rows=with_row_key
) -> DataFrame:
    """``docs`` without the rows whose text is already in ``index`` or earlier in the batch.

    ``number_rows`` tells repeated rows apart.
    """
    key = free_name(docs, "row_key")
    keyed = number_rows(docs, key)
    kept = dedup_against_index(keyed, index, id_col, text_col, key).filter("kept")
    return keyed.join(kept.select(F.col("row").alias(key)), key, "left_semi").drop(key)
