"""Load-side operators: stamping, keyed latest-line merge, mergeable rollup state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.schemas import USER_KEYS, USER_MEASURES

# Columns that must be present for a line to enter the bronze layer.
REQUIRED_LINE_COLUMNS = ["record_id", "export_id", "exported_at", "activity_date"]


def stamp_ingestion(df: DataFrame, ts=None) -> DataFrame:
    """Add ``ingestion_ts``: one value for the whole load (fixed ``ts`` if given)."""
    value = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    return df.withColumn("ingestion_ts", value)


def line_is_loadable(required: list[str] = REQUIRED_LINE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_per_key(lines: DataFrame, keys=("user_id", "activity_date"), order=("exported_at", "record_id")) -> DataFrame:
    """One line per key: the one latest by (exported_at, record_id).

    Written as a ``max_by`` aggregate rather than a window, so it gets a
    partial (map-side) phase: a key with many versions is reduced inside each
    input partition before the shuffle, and no task sorts a hot key's lines.
    """
    value_cols = [c for c in lines.columns if c not in keys]
    picked = lines.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("__row")
    )
    return picked.select(*[F.col(k) for k in keys], *[F.col("__row." + c).alias(c) for c in value_cols]).select(
        *lines.columns
    )


def rollup_partials(silver: DataFrame, keys=USER_KEYS, measures=USER_MEASURES) -> DataFrame:
    """Per-key sums and non-NULL counts of each measure: a mergeable rollup state."""
    aggs = []
    for src, out in measures:
        aggs += [F.sum(src).alias(f"{out}__sum"), F.count(src).alias(f"{out}__n")]
    return silver.groupBy(*keys).agg(*aggs)


def merge_partials(*states: DataFrame, keys=USER_KEYS, measures=USER_MEASURES) -> DataFrame:
    """Add rollup states key by key (NULL is a key value of its own)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    aggs = []
    for _, out in measures:
        aggs += [F.sum(f"{out}__sum").alias(f"{out}__sum"), F.sum(f"{out}__n").cast("bigint").alias(f"{out}__n")]
    return union.groupBy(*keys).agg(*aggs)


def finish_rollup(state: DataFrame, keys=USER_KEYS, measures=USER_MEASURES) -> DataFrame:
    """Averages from a rollup state: sum / count, NULL when nothing was counted."""
    return state.select(
        *keys,
        *[
            F.when(F.col(f"{out}__n") > 0, F.col(f"{out}__sum").cast("double") / F.col(f"{out}__n")).alias(out)
            for _, out in measures
        ],
    )
