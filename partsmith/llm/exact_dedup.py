"""Exact deduplication with a stateful stream over text digests.

Every document lands as one small row: its SHA-256 digest, its id and the
place of its content (file and row).  A streaming aggregation keeps, per
digest, the document that stays and the number of copies.  Its state lives in
RocksDB and never expires, so later arrivals meet all earlier ones.  Where a
digest was hit more than once, the texts are fetched again and compared byte
by byte; should two different texts ever share a digest, their groups are
formed by the text itself.

Everything runs on built-in functions.  Copies are counted by partial
aggregates, so a text that makes up a third of all rows is never gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.tables import materialize
from partsmith.session import new_output_path, read_table

#: Keep state on disk, and don't reserve space ahead for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

DIGEST_SCHEMA = "doc_id bigint, file string, row bigint, digest binary"


def sha256(text: Column) -> Column:
    """The 32-byte SHA-256 digest of a text in UTF-8."""
    return F.unhex(F.sha2(text, 256))


def _located(docs: DataFrame) -> DataFrame:
    """Whole texts with ids and content locators; ``docs`` must be read from Parquet files."""
    place = docs.metadataColumn("_metadata")
    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), place["file_path"].alias("file"),
                       place["row_index"].alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def update_digest_state(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Feed newly landed digest rows to the keyed state and return the whole state.

    Returns ``digest, keeper (doc_id, file, row), copies``.  The keeper is the
    copy with the largest id; of equal ids, the one with the largest locator.
    Calling it again after more rows landed continues from the stored state.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch={batch_id}")

    arrivals = spark.readStream.schema(DIGEST_SCHEMA).parquet(landing)
    state = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"),
                                           F.count(F.lit(1)).alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = (state.writeStream.outputMode("update").foreachBatch(save)
                  .option("checkpointLocation", f"{state_dir}/checkpoint")
                  .trigger(availableNow=True).start())
        stream.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    updates = spark.read.schema("digest binary, keeper struct<doc_id: bigint, file: string, row: bigint>, "
                                "copies bigint").parquet(f"{state_dir}/updates/*")
    # The count of a digest only grows, so its largest update is its latest.
    return updates.groupBy("digest").agg(F.max_by("keeper", "copies").alias("keeper"),
                                         F.max("copies").alias("copies"))


def find_exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents by identical text and name the one of each group that stays.

    ``docs`` holds ``doc_id`` and ``text`` and is read from Parquet files.
    Null text counts as empty.  Returns one row per input row: ``doc_id, file,
    row, digest, keep_id, group_size, kept``.  Exactly one row of a group is
    kept, also where ids are null or repeated.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    base = new_output_path(spark, "exact_dedup")
    texts = _located(docs)
    texts.select("doc_id", "file", "row", digest(F.col("text")).alias("digest")).write.parquet(f"{base}/landing")
    landed = spark.read.schema(DIGEST_SCHEMA).parquet(f"{base}/landing")
    state = materialize(update_digest_state(spark, f"{base}/landing", f"{base}/state"), "digest_state")

    hits = landed.join(state.where("copies > 1").select("digest"), "digest", "left_semi")
    hit_texts = hits.select("file", "row", "digest").join(texts.select("file", "row", "text"), ["file", "row"])
    clashes = materialize(hit_texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                          .where("low <> high").select("digest"), "digest_clashes")

    sound = landed.join(state, "digest")
    if not clashes.isEmpty():
        sound = sound.join(clashes, "digest", "left_anti")
    result = sound.select("doc_id", "file", "row", "digest", F.col("keeper.doc_id").alias("keep_id"),
                          F.col("copies").alias("group_size"), _is_keeper().alias("kept"))
    if clashes.isEmpty():
        return result
    unlike = landed.join(clashes, "digest", "left_semi").join(texts.drop("doc_id"), ["file", "row"])
    groups = unlike.groupBy("text").agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"),
                                        F.count(F.lit(1)).alias("copies"))
    return result.unionByName(unlike.join(groups, "text").select(
        "doc_id", "file", "row", "digest", F.col("keeper.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"), _is_keeper().alias("kept")))


def _is_keeper() -> Column:
    return (F.col("keeper.file") == F.col("file")) & (F.col("keeper.row") == F.col("row"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of every group of equal texts; all columns stay."""
    place = docs.metadataColumn("_metadata")
    dropped = materialize(find_exact_copies(docs).where(~F.col("kept"))
                          .select(F.col("file").alias("_file"), F.col("row").alias("_row")), "dropped_copies")
    return docs.join(dropped, (place["file_path"] == dropped["_file"]) & (place["row_index"] == dropped["_row"]),
                     "left_anti")


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    copies = find_exact_copies(read_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: States what ``exact_dedup`` returns.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
