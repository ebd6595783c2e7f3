"""Benchmark decontamination that also catches questions with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed placeholders.
Runs of template words are matched by a hash join. A match in other values counts only if
each value of the item has one value in the document over the whole matched stretch.
Items too short or too full of values for a template are found word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romiflow.llm.bloom import bloom_filter, drop_ids, possibly_in
from romiflow.llm.words import Words, blocks, hash_words, mix, sentences, windows

# Template words in a window, and how many of them must be literal.
WINDOW, MIN_LITERAL = 8, 5
# Part of a benchmark item's windows that a document must hold.
MIN_SHARE = 0.3
# Words of one matched stretch that are enough whatever part of the item they are.
MIN_WORDS = 25

# Units of measure that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg t oz lb lbs gram grams kilogram kilograms ton tons ounce ounces pound pounds "
    "ml cl l liter liters litre litres gallon gallons cup cups "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "usd eur gbp dollar dollars euro euros cent cents percent degrees mph kmh"
).split()

_UNITS = np.sort(hash_words(pa.array([" ".join(UNITS)])).hashes)
_NUMBER, _NAME, _UNIT = np.arange(1, 4, dtype=np.uint64)


def template(words: Words, lowered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word's template form, and whether it was replaced by a placeholder.

    `lowered` has the hashes of the words in lower case. A number is all digits. A unit follows a number. A name starts with a capital,
    goes on in lower case and doesn't begin a sentence.
    """
    out, data, n = lowered.copy(), words.data, len(words.starts)
    if not n:
        return out, np.zeros(0, bool)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57), dtype=np.int32)])
    number = digits[words.ends] - digits[words.starts] == words.ends - words.starts
    after = np.zeros(n, bool)
    after[1:] = number[:-1]
    after[words.first[:-1][words.counts() > 0]] = False
    unit = after & np.isin(lowered, _UNITS)
    head, second = data[words.starts], data[np.minimum(words.starts + 1, len(data) - 1)]
    accented = (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = ((head >= 65) & (head <= 90) & ((second < 65) | (second > 90)) & (words.ends - words.starts > 1)) | accented
    name[sentences(words)] = False
    for where, kind in ((number, _NUMBER), (name, _NAME), (unit, _UNIT)):
        out[where] = kind
    return out, number | name | unit


def _windows(docs: DataFrame, id_col: str, text_col: str, known=None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """id, position, hash and replaced values of every template window, and the size of literal ones (else 0).

    Without `known`, texts that have no template window give literal ones of WINDOW words,
    or one of all their words. With `known`, a broadcast Bloom filter, every text gives
    the template windows and the literal ones of `sizes` that are in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            words = hash_words(batch.column(1))
            lowered = hash_words(pc.utf8_lower(batch.column(1))).hashes  # also letters outside ASCII
            form, replaced = template(words, lowered)
            found, at = windows(words, form, WINDOW)
            total = np.concatenate([[0], np.cumsum(replaced)])
            keep = total[at + WINDOW] - total[at] <= WINDOW - MIN_LITERAL
            if known is not None:
                keep &= possibly_in(found, known.value)
            found, at = found[keep], at[keep]
            values = [lowered[k : k + WINDOW][replaced[k : k + WINDOW]].view(np.int64) for k in at]
            parts, wanted = [(found, at, np.zeros(len(at), np.int64))], np.minimum(words.counts(), WINDOW)
            wanted[np.searchsorted(words.first, at, side="right") - 1] = 0
            for size in sizes if known is not None else np.unique(wanted[wanted > 0]).tolist():
                found, at = windows(words, lowered, size)
                found = mix(found + np.uint64(size))  # apart from templates
                keep = possibly_in(found, known.value) if known is not None else wanted[np.searchsorted(words.first, at, side="right") - 1] == size
                parts.append((found[keep], at[keep], np.full(keep.sum(), size)))
            found, at, literal = (np.concatenate(x) for x in zip(*parts, strict=True))
            values += [[]] * (len(at) - len(values))
            doc = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(at - words.first[doc]), pa.array(found.view(np.int64)), pa.array(values, pa.list_(pa.int64())), pa.array(literal)],
                ["id", "at", "window", "values", "literal"],
            )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, at long, window long, values array<long>, literal long")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, in its own or in other values.

    Columns: id, item id, start (first matching word of the document), windows (matched),
    share (of the item's windows), exact (whether all values are the item's own).
    A passage counts if it holds `min_share` of the item's windows or MIN_WORDS words.
    One row per document and item. Items of under WINDOW words are found as a whole only, in their own values; null or
    empty texts match nothing; null ids are left out; repeated rows count once; other columns are ignored.
    """
    items = _windows(benchmark.where(F.col(item_col).isNotNull()), item_col, text_col).toDF("item", "item_at", "window", "item_values", "literal").distinct().checkpoint()
    known = docs.sparkSession.sparkContext.broadcast(bloom_filter(items.select("window"), items.count()))
    sizes = tuple(r[0] for r in items.where("literal > 0").select("literal").distinct().collect())  # at most WINDOW
    hits = _windows(docs.where(F.col(id_col).isNotNull()), id_col, text_col, known, sizes).drop("literal").join(items, "window")

    own = F.col("values") == F.col("item_values")
    # A stretch has one shift between the two texts, so it has at most an item's number of windows.
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("values", "item_values"))))
    stretches = hits.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        pairs.alias("pairs"),
        F.struct(F.min("at").alias("start"), F.collect_set("item_at").alias("places")).alias("all"),
        F.struct(F.min(F.when(own, F.col("at"))).alias("start"), F.collect_set(F.when(own, F.col("item_at"))).alias("places")).alias("own"),
    )
    # Two values of an item may become equal. Where one becomes two, only windows in the item's own values count.
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_values"]))) == F.size("pairs")
    same = F.forall("pairs", lambda p: p["values"] == p["item_values"])
    stretches = stretches.select("id", "item", F.when(consistent, F.col("all")).otherwise(F.col("own")).alias("match"), (same | ~consistent).alias("exact"))
    step = F.struct(F.lit(-WINDOW).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        F.array_sort("match.places"), step, lambda s, at: F.struct(at.alias("last"), (s["words"] + F.least(at - s["last"], F.lit(WINDOW))).alias("words")), lambda s: s["words"]
    )
    found = stretches.select("id", "item", "match.start", F.explode("match.places").alias("place"), "exact", covered.alias("covered"))
    found = found.groupBy("id", "item").agg(
        F.min("start").alias("start"), F.count_distinct("place").alias("windows"), F.min("exact").alias("exact"), F.max("covered").alias("covered")
    )
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("of"))
    found = found.join(sizes, "item").withColumn("share", F.col("windows") / F.col("of")).where((F.col("share") >= min_share) | (F.col("covered") >= MIN_WORDS))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "windows", "share", "exact")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, all columns kept; null ids stay."""
    return drop_ids(docs, contaminated(docs, benchmark, min_share, id_col, text_col).select(id_col).distinct(), id_col)
