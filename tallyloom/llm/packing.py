"""Batches of documents of similar length with the least padding.

Dynamic programming over the histogram of all lengths picks the bucket boundaries; inside a bucket
documents fill batches up to a token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import written
from tallyloom.operators.ranking import global_positions

#: Lengths up to EXACT are histogram cells of their own; longer ones share cells 1/STEPS wide, so
#: that the histogram stays small however long the documents are.
EXACT, STEPS = 2048, 256


#: Thai, Lao, Burmese, Khmer, Chinese and Japanese, which are written without spaces between words.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"


def count_words(text: str) -> Column:
    """Words between ASCII white space; 0 for null. Each character of scripts without spaces is a word."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+")), F.lit(0))


def _cell(length: Column) -> Column:
    width = F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(EXACT)) / EXACT))) * EXACT / STEPS
    return F.when(length <= EXACT, length).otherwise(F.ceil(length / width) * width).cast("long")


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Split ascending histogram cells into up to ``buckets`` runs so that padding every document to
    the longest of its run costs least. Returns the index after each run's last cell."""
    n = len(counts)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # Padded size is what varies: a run (i, j] costs longest[j-1] * documents in it.
    cost = np.concatenate([[0.0], longest * before[1:]])
    choice = np.zeros((min(buckets, n), n + 1), np.int32)
    for k in range(1, min(buckets, n)):
        now = cost.copy()
        for j in range(1, n + 1):
            options = cost[:j] + longest[j - 1] * (before[j] - before[:j])
            i = int(np.argmin(options))
            now[j], choice[k, j] = options[i], i
        cost = now
    ends, j = [], n
    for k in range(min(buckets, n) - 1, -1, -1):
        if j:
            ends.append(j)
            j = int(choice[k, j])
    return ends[::-1]


def pack(docs: DataFrame, length: Column | None = None, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """Assign every row to a batch of at most ``budget`` tokens, padding included.

    Reads ``doc_id`` and what ``length`` needs (default: the words of ``text``); returns per row
    ``doc_id``, ``n_tokens``, ``bucket``, ``padded_length`` (the longest length in the bucket) and
    ``batch_id`` (a long, unique over buckets). A row longer than the budget is a batch alone. Null
    and empty texts have length 0 and are packed too; rows that repeat are packed each."""
    length = count_words("text") if length is None else length
    sized = written(docs.select("doc_id", length.cast("long").alias("n_tokens")), "lengths")
    cells = sized.groupBy(_cell(F.col("n_tokens")).alias("cell"))
    cells = cells.agg(F.count("*").alias("rows"), F.max("n_tokens").alias("longest")).orderBy("cell").collect()
    counts = np.array([c.rows for c in cells], np.int64)
    longest = np.array([c.longest for c in cells], np.int64)
    before = np.concatenate([[0], np.cumsum(counts)])
    plan, start, batches = [], 0, 0
    for bucket, end in enumerate(best_boundaries(longest, counts, buckets) if cells else []):
        padded, first = int(longest[end - 1]), int(before[start])
        room = max(1, budget // max(padded, 1))
        plan.append((bucket, int(longest[start - 1]) if start else -1, padded, first, room, batches))
        batches += -(-int(before[end] - before[start]) // room)
        start = end
    schema = "bucket int, above long, padded_length long, first long, room long, batches long"
    plan = docs.sparkSession.createDataFrame(plan, schema)
    placed = global_positions(sized, [F.col("n_tokens"), F.xxhash64("doc_id")], "position")
    fits = (F.col("n_tokens") > F.col("above")) & (F.col("n_tokens") <= F.col("padded_length"))
    batch = F.col("batches") + F.floor((F.col("position") - 1 - F.col("first")) / F.col("room"))
    return placed.join(F.broadcast(plan), fits).select(
        "doc_id", "n_tokens", "bucket", "padded_length", batch.cast("long").alias("batch_id")
    )
