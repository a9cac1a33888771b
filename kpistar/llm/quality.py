"""Quality rules whose thresholds follow the data.

Every document gets a few measures of its words.  Hard rules reject what is
never text: too few words, or largely repeated passages.  The others have no
fixed cutoff: quantile sketches of each measure are built per language and
source, and a document is rejected if it lies far outside what is usual there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kpistar.llm import words as W
from kpistar.llm.components import broadcast_if_small, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

#: The weight, in documents, that a language's quartiles have in those of its sources, and the quartiles of all documents in a language's.
PRIOR_WEIGHT = 200
#: How many times the distance between the quartiles a document may lie outside them.
REACH = 5.0
#: Items a quantile sketch keeps per level; its rank error is then below half a percent.
SKETCH_SIZE = 800
#: The judged ratios, each with the least distance between the quartiles to assume, so that a group of alike documents tolerates small differences.
RATIOS = {"word_length": 0.5, "symbols_per_word": 0.02, "stuttered_words": 0.04}

#: n_stuttered counts words equal to the word before; n_repeat_words those in five-word windows that occur again in the text.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_stuttered", "n_dup_lines", "n_repeat_words"]
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _of_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal things in the same text."""
    return W.mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _measure_run(run: W.Run) -> np.ndarray:
    n = len(run.bounds) - 1
    words = W.find_words(run)
    visible = (run.data > 32) | (run.data < 9) | ((run.data > 13) & (run.data < 32))
    letters = W.per_text(run, visible & ((run.data & 0xC0) != 0x80))
    symbols = W.per_text(run, _IS_SYMBOL[run.data])

    starts = np.unique(np.concatenate([run.bounds[:-1], np.flatnonzero(run.data == 10) + 1]))
    starts = starts[starts < len(run.data)]
    ends = np.concatenate([starts[1:], [len(run.data)]])[:len(starts)]
    ends = ends - (run.data[ends - 1] == 10)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(run.bounds, starts, side="right") - 1
    keys = _of_text(W.hash_spans(run, starts, ends), text)
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]

    hashes = W.hash_spans(run, words.starts, words.ends)
    stuttered = words.texts[1:][(hashes[1:] == hashes[:-1]) & (words.texts[1:] == words.texts[:-1])]
    first, values = W.windows(words, hashes, WINDOW_WORDS)
    values = _of_text(values, words.texts[first])
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    cover = np.zeros(len(words.starts) + 1, np.int64)
    if len(twice):
        hits = first[twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values]
        cover[hits] += 1
        cover[hits + WINDOW_WORDS] -= 1
    repeated = words.texts[np.cumsum(cover[:-1]) > 0]
    return np.stack([np.bincount(words.texts, minlength=n), letters, symbols, np.bincount(stuttered, minlength=n),
                     np.bincount(text[again], minlength=n), np.bincount(repeated, minlength=n)])


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    """The word measures of each text, as a struct."""
    found = [_measure_run(run) for run in W.runs(texts)]
    table = np.concatenate(found, axis=1) if found else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row, pa.int64()) for row in table], MEASURES)


#: Kept from being repeated where a filter on its result moves below other steps.
measures = _measures.asNondeterministic()


def _ratios(m: str) -> dict[str, Column]:
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    return {"word_length": F.col(f"{m}.word_chars") / words,
            "symbols_per_word": F.col(f"{m}.n_symbols") / words,
            "stuttered_words": F.col(f"{m}.n_stuttered") / words}


def _base_failed(m: str) -> Column:
    words = F.col(f"{m}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEAT_PERCENT * words)


def thresholds(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
               source_column: str = "source", prior_weight: int = PRIOR_WEIGHT, reach: float = REACH) -> DataFrame:
    """The accepted range of each ratio for every (language, source): columns
    language, source and limits, a map from the ratio's name to (low, high).

    The sketches of the sources merge into that of their language, and those
    into one of all documents, without reading a text again.  The fewer documents
    a source has in a language, the more its limits lean on the language's, and
    those of a small language on all documents'.
    """
    measured = documents.select(F.col(language_column).alias("language"), F.col(source_column).alias("source"),
                                measures(F.col(text_column)).alias("m"))
    judged = measured.select("language", "source", _base_failed("m").alias("failed"),
                             *[c.alias(name) for name, c in _ratios("m").items()])
    # Failed documents still name their group, but their ratios don't shape it.
    sketches = judged.groupBy("language", "source").agg(
        F.count(F.when(~F.col("failed"), 1)).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~F.col("failed"), F.col(name)), SKETCH_SIZE).alias(name) for name in RATIOS])

    def merged(*by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias("n"), *[
            F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in RATIOS])

    def level(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[c for c in ("language", "source") if c in df.columns],
                         F.struct("n", *RATIOS).alias(name))

    everything = level(merged(F.lit(0).alias("one")), "everything")
    language = level(merged("language"), "by_language").withColumnRenamed("language", "l")
    groups = (level(sketches, "own").join(language, F.col("language").eqNullSafe(F.col("l")))
              .join(F.broadcast(everything), F.lit(True)))
    def quartile(name: str, q: float) -> Column:
        blended = F.lit(None).cast("double")
        for level_name in ("everything", "by_language", "own"):
            n = F.col(f"{level_name}.n")
            value = F.when(n > 0, F.kll_sketch_get_quantile_double(F.col(f"{level_name}.{name}"), F.lit(q)))
            blended = F.coalesce((n * value + prior_weight * blended) / (n + prior_weight), value, blended)
        return blended

    limits = []
    for name, least in RATIOS.items():
        low, high = quartile(name, 0.25), quartile(name, 0.75)
        spread = reach * F.greatest(high - low, F.lit(least))
        limits += [F.lit(name), F.struct((low - spread).alias("low"), (high + spread).alias("high"))]
    return groups.select("language", "source", F.create_map(*limits).alias("limits"))


def judge(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
          source_column: str = "source", prior_weight: int = PRIOR_WEIGHT, reach: float = REACH) -> DataFrame:
    """All rows and columns of ``documents`` with a struct column ``quality``: the
    measures, base_failed and kept.

    A null or empty text has no words and fails the hard rules.  Documents
    without a language or source form groups of their own.  A document on its
    group's limit is kept, and equal texts of one group get equal verdicts.  An
    existing column ``quality`` is replaced; an empty table stays empty.
    """
    limits = thresholds(documents, text_column, language_column, source_column, prior_weight, reach)
    limits = stored(limits.select(F.struct("language", "source").alias("__group"), F.col("limits").alias("__limits")))
    rows = documents.drop("quality").withColumn("__measures", measures(F.col(text_column)))
    group = F.struct(F.col(language_column).alias("language"), F.col(source_column).alias("source"))
    rows = rows.join(broadcast_if_small(limits), group.eqNullSafe(F.col("__group")), "left")
    inside = F.lit(True)
    for name, ratio in _ratios("__measures").items():
        limit = F.col("__limits")[name]
        inside = inside & F.coalesce(ratio.between(limit["low"], limit["high"]), F.lit(True))
    failed = _base_failed("__measures")
    quality = F.struct(*[F.col(f"__measures.{name}").alias(name) for name in MEASURES],
                       failed.alias("base_failed"), (~failed & inside).alias("kept"))
    return rows.withColumn("quality", quality).drop("__measures", "__group", "__limits")
