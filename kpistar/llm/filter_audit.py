"""How document filters interact, kept current while documents stream in.

Each micro-batch turns its documents into masks, one bit per filter that a document
fails, and adds them to counters per part of the corpus.  Whether a text repeats one
with a smaller id can change with every batch: the smallest id of each text is kept as
state, and when a smaller one arrives, the mask counted for the earlier holder is taken
back and counted again as a repeat.  What any order of the filters removes follows from
the counters alone.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from kpistar.llm import words as W
from kpistar.llm.components import stored

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: The bit of documents whose text an earlier id has; failed_filters sets the lower ones.
REPEATED = 16

#: Micro-batches in which a first run takes the files that are there.
BATCHES = 4
#: State: which documents hold the smallest id of their text.  A later row with a smaller id replaces earlier ones.
_HOLDERS = "batch long, key binary, doc_id long, part string, mask int, good boolean, toxic boolean"
_CHANGES = "batch long, part string, mask int, good boolean, toxic boolean, n long"


def _distinct(words: W.Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different words each of the ``n`` texts has."""
    keys = W.mix(hashes + words.texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return np.bincount(words.texts[order[first]], minlength=n)


@F.arrow_udf(IntegerType())
def failed_filters(texts: pa.Array) -> pa.Array:
    """The filters each text fails, as bits in this order: too few words, too few different
    words, too many capitals, a symbol of markup or code."""
    masks = []
    for run in W.runs(texts):
        words = W.find_words(run)
        n = len(run.bounds) - 1
        n_words = np.bincount(words.texts, minlength=n)
        n_chars = W.per_text(run, (run.data & 0xC0) != 0x80)
        fails = [n_words < MIN_WORDS,
                 100 * _distinct(words, W.hash_spans(run, words.starts, words.ends), n) < MIN_DISTINCT_PERCENT * n_words,
                 100 * W.per_text(run, (run.data >= 65) & (run.data <= 90)) > MAX_CAPITAL_PERCENT * n_chars,
                 W.per_text(run, _IS_SYMBOL[run.data]) > 0]
        masks.append(sum(fail.astype(np.int32) << k for k, fail in enumerate(fails)))
    return pa.array(np.concatenate(masks) if masks else [], pa.int32())


def _count_batch(folder: str, labels: DataFrame):
    """The function that adds one micro-batch.  A repeated call for the same batch writes the same files again."""
    def count(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = stored(batch.join(labels, "doc_id", "left").select(
            "key", "doc_id", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
        before = spark.read.schema(_HOLDERS).parquet(f"{folder}/holders").where(F.col("batch") < number).drop("batch")
        seen = rows.select("key", F.col("doc_id").alias("arrived"), F.lit(None).cast("long").alias("known")).unionByName(
            before.select("key", F.lit(None).cast("long").alias("arrived"), F.col("doc_id").alias("known")))
        first = stored(seen.groupBy("key").agg(F.min("arrived").alias("arrived"), F.min("known").alias("known"))
                       .where("arrived is not null and (known is null or arrived <= known)"))
        holders = rows.join(first.select("key", F.col("arrived").alias("doc_id")), ["key", "doc_id"], "left_semi")
        holders.write.mode("overwrite").parquet(f"{folder}/holders/batch={number}")

        replaced = before.join(first.where("arrived < known").select("key", F.col("known").alias("doc_id")), ["key", "doc_id"], "left_semi")
        holding = spark.read.parquet(f"{folder}/holders/batch={number}")
        as_repeat = F.when(F.col("doc_id").isNull(), F.col("mask")).otherwise(F.col("mask").bitwiseOR(F.lit(REPEATED)))

        def changes(df: DataFrame, mask: Column, sign: int) -> DataFrame:
            return df.select("part", mask.alias("mask"), "good", "toxic", F.lit(sign).alias("n"))

        total = (changes(rows, as_repeat, 1)
                 .unionByName(changes(holding, as_repeat, -1)).unionByName(changes(holding, F.col("mask"), 1))
                 .unionByName(changes(replaced, F.col("mask"), -1)).unionByName(changes(replaced, as_repeat, 1)))
        (total.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}"))
    return count


def count_failures(spark: SparkSession, documents_path: str, labels: DataFrame, folder: str, batches: int = BATCHES) -> DataFrame:
    """Stream the documents below a path into counters and return them: part, mask, good, toxic, n.

    ``folder`` holds the state.  Called again with the same folder, after a stop or when
    files were added, it goes on with the files not yet counted.  The parts are the values
    of ``source``; a null source is the part '', a null text is empty, and a document
    without an id is never a repeat nor makes others one.  Rows that share an id and a text
    don't repeat each other.  ``labels`` (doc_id, quality, toxic) may lack documents, which
    are then neither good nor toxic, and of repeated ones any 1 counts.  No documents give
    no rows; other columns are ignored.
    """
    static = spark.read.parquet(documents_path)
    per_batch = max(1, math.ceil(len(static.inputFiles()) / batches))
    # As a pattern, the path may also be that of a single file, which a stream otherwise refuses.
    parent, name = documents_path.rstrip("/").rsplit("/", 1)
    stream = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", per_batch).parquet(f"{parent}/{{{name}}}")
    text = F.coalesce("text", F.lit(""))
    masks = stream.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("mask"),
                          F.unhex(F.sha2(text, 256)).alias("key"))
    flags = (labels.where("quality = 1 or toxic = 1").groupBy("doc_id")
             .agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]))
    for name, schema in (("holders", _HOLDERS), ("changes", _CHANGES)):
        spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{folder}/{name}/batch=-1")
    query = (masks.writeStream.foreachBatch(_count_batch(folder, flags))
             .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    changes = spark.read.schema(_CHANGES).parquet(f"{folder}/changes")
    return changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def compare_orders(counters: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order, per part, from the counters.

    Columns part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost and shapley, the filter's removals summed over all orders.  Bit k of a mask
    stands for the k-th filter.  No counters give no rows.
    """
    bit = {name: 1 << k for k, name in enumerate(filters)}
    steps = [(("".join(order)), step + 1, sum(bit[x] for x in order[:step]), bit[order[step]])
             for order in itertools.permutations(filters) for step in range(len(filters))]
    cases = sorted({(earlier, own) for _, _, earlier, own in steps})
    orders = counters.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, own int")
    each = counters.withColumn("case", F.explode(F.array(*[
        F.struct(F.lit(earlier).alias("earlier"), F.lit(own).alias("own")) for earlier, own in cases]))).select("*", "case.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def count(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    effects = each.groupBy("part", "earlier", "own").agg(
        count(~fails & ~gone, "kept"), count(fails & ~gone, "removed"), count(fails & gone, "redundant"),
        count(F.col("mask") == F.col("own"), "unique_fails"),
        count(fails & ~gone & F.col("good"), "good_lost"), count(fails & ~gone & F.col("toxic"), "toxic_lost"))
    # How many orders put exactly these filters before the own one.
    ways = orders.groupBy("earlier", "own").agg(F.count("*").alias("ways"))
    shapley = (effects.join(F.broadcast(ways), ["earlier", "own"]).groupBy("part", "own")
               .agg(F.sum(F.col("removed") * F.col("ways")).alias("shapley")))
    return (effects.join(F.broadcast(orders), ["earlier", "own"]).join(shapley, ["part", "own"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
