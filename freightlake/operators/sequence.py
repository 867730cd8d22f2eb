"""Ordered scans within a key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task. A reused shipment id can hold a large share of all events, so
the scans here split each key's rows into minute buckets of its timestamp:

1. rows are windowed within ``(key, minute)``: running values and the
   previous row inside the bucket;
2. each bucket is summarised to one row (its count, first and last value);
3. the bucket summaries of a key are scanned in order. A key has at most
   one summary per minute of its time span, so this window is bounded by
   the span of the data, not by its volume;
4. summaries are joined back on ``(key, minute)``, which spreads a hot key
   over as many tasks as it has busy minutes.

The result equals the plain per-key window over the same total order.
:func:`runs` builds on it to find stretches of equal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.columns import MICROS_PER_MINUTE

BUCKET = "_bucket"


def ordered_scan(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str],
    previous_of: str | None = None,
    count_when: Column | None = None,
) -> DataFrame:
    """Add per-key ordered context to each row.

    ``df`` must have a non-NULL ``ts``; ``order`` is the total order inside
    a key and must start with ``ts``. Added columns:

    * ``key_first_ts``: the smallest ``ts`` of the row's key;
    * ``previous_value``: ``previous_of`` of the preceding row (NULL for the first);
    * ``running_count``: rows at or before this one where ``count_when`` holds, or
      their sum if it is a whole number;
    * ``key_count``: rows of the key where ``count_when`` holds.
    """
    order = list(order)
    if order[0] != ts:
        raise ValueError("the order must start with the timestamp column")
    flag = (count_when if count_when is not None else F.lit(False)).cast("int")
    rows = df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_MINUTE))).withColumn(
        "_flag", F.coalesce(flag, F.lit(0))
    )
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c) for c in order])
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_local", F.sum("_flag").over(running)
    )
    ordering = F.struct(*[F.col(c) for c in order])
    summary_aggs = [F.sum("_flag").alias("_n"), F.min(ts).alias("_bucket_first")]
    if previous_of is not None:
        rows = rows.withColumn("_lag", F.lag(previous_of).over(in_bucket))
        summary_aggs.append(F.max_by(F.col(previous_of), ordering).alias("_last"))
    buckets = rows.groupBy(key, BUCKET).agg(*summary_aggs)
    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    whole_key = Window.partitionBy(key)
    buckets = buckets.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "key_count": F.sum("_n").over(whole_key).cast("long"),
            "key_first_ts": F.min("_bucket_first").over(whole_key),
        }
    )
    keep = [key, BUCKET, "_before", "key_count", "key_first_ts"]
    if previous_of is not None:
        buckets = buckets.withColumn("_prev_last", F.lag("_last").over(by_bucket))
        keep.append("_prev_last")
    out = rows.join(buckets.select(*keep), on=[key, BUCKET], how="inner")
    out = out.withColumn("running_count", (F.col("_before") + F.col("_local")).cast("long"))
    if previous_of is not None:
        out = out.withColumn(
            "previous_value", F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_lag"))
        )
    drop = [BUCKET, "_flag", "_rn", "_local", "_before", "_lag", "_prev_last"]
    return out.drop(*[c for c in drop if c in out.columns])


def runs(df: DataFrame, key: str, ts: str, order: Sequence[str], value: str) -> DataFrame:
    """Longest runs of consecutive rows of a key with the same ``value``.

    ``ts`` and ``value`` must not be NULL. Returns, per ``key`` and ``run_no``
    (from 1): ``value``, the run's first row (``order`` columns prefixed with
    ``first_``), ``last_ts``, its number of ``rows``, and ``next_ts``, where the
    key's next run starts (NULL for the last).
    """
    scanned = ordered_scan(df.select(key, *order, value), key, ts, order, previous_of=value)
    starts = scanned.select(key, *order, value, (~F.col("previous_value").eqNullSafe(F.col(value))).alias("_starts"))
    numbered = ordered_scan(starts, key, ts, order, count_when=F.col("_starts"))
    found = numbered.groupBy(key, F.col("running_count").alias("run_no")).agg(
        F.min(value).alias(value), F.min(F.struct(*order)).alias("_first"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    after = found.select(key, (F.col("run_no") - 1).alias("run_no"), F.col(f"_first.{ts}").alias("next_ts"))
    return found.join(after, [key, "run_no"], "left").select(
        key, "run_no", value, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order], "last_ts", "rows", "next_ts")


def dealt_anew(frame: DataFrame) -> DataFrame:
    """Spread an aggregate's rows out again before a join.

    Adaptive execution can split a hot key of a join only if both sides come
    straight from a shuffle, which an aggregate by the same key doesn't.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))
