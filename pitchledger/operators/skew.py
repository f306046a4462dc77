"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.literals import identifier, literal_list

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 11
# Keys below this row count are cheap for a single task, regardless of their share of the data.
MIN_HOT_ROWS = 1_000
# Hot keys are split into salt buckets this many times smaller than an average partition.
SPLITS_PER_PARTITION = 8

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average shuffle partition.

    These only affect how rows are distributed. Misclassifying a key does not change the result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    estimated_rows: int
    pieces: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> str:
        return f"{_key_hash(self.columns)} IN ({literal_list(self.hashes)})"


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate hot keys from a sample. There are always fewer hot keys than shuffle partitions."""
    return _sample_keys(rows, [columns])[0]


def find_hot_keys_by_column(rows: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Estimate hot keys for each column independently, in a single pass."""
    return dict(zip(columns, _sample_keys(rows, [[column] for column in columns])))


def _sample_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Estimate hot keys for each set of key columns from one sample.

    A constant is prepended to the key hashes so the same aggregation also yields the sample size.
    """
    num_partitions = partition_count(rows.sparkSession)
    hashes = rows.selectExpr(f"array(0L, {', '.join(map(_key_hash, keys))}) AS hashes")
    sample = hashes.sample(SAMPLE_FRACTION, SAMPLE_SEED).selectExpr(
        "posexplode(hashes)"
    )
    counts = sample.groupBy("pos", "col").agg(F.count("*").alias("rows"))
    frequent_keys = counts.filter(f"rows > {MIN_HOT_ROWS * SAMPLE_FRACTION}D").orderBy(
        F.desc("rows")
    )
    top_keys = frequent_keys.limit(len(keys) * num_partitions + 1).collect()
    sample_size = top_keys[0].rows if top_keys else 1

    def build_hot_keys(position: int, columns: Sequence[str]) -> HotKeys:
        hot = [
            key
            for key in top_keys
            if key.pos == position and key.rows * num_partitions > sample_size
        ]
        hot_row_count = sum(key.rows for key in hot)
        return HotKeys(
            columns=tuple(columns),
            hashes=tuple(sorted(key.col for key in hot)),
            estimated_rows=round(hot_row_count / SAMPLE_FRACTION),
            pieces=math.ceil(
                hot_row_count / sample_size * num_partitions * SPLITS_PER_PARTITION
            ),
        )

    return [
        build_hot_keys(position, columns)
        for position, columns in enumerate(keys, start=1)
    ]


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table that is not skewed.

    If the table fits the broadcast threshold, a plain join lets Spark broadcast it. Otherwise,
    rows with hot keys are salted with a hash of the ``spread_by`` column, which should vary within
    a key, and the matching lookup rows are replicated once per salt value. The salt is
    deterministic, so a retried task sends its rows to the same partitions.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``hot`` is either precomputed hot keys
    or a DataFrame to sample that has the same keys as ``rows`` and is cheaper to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    is_known_unskewed = isinstance(hot, HotKeys) and not hot
    if is_known_unskewed or fits_broadcast(table):
        return rows.join(table, join_keys, how)
    if not isinstance(hot, HotKeys):
        hot = find_hot_keys(rows if hot is None else hot, join_keys)
    if not hot:
        return rows.join(table, join_keys, how)
    if any(dict(rows.dtypes)[key] != dict(table.dtypes)[key] for key in join_keys):
        raise TypeError(
            f"The columns {join_keys} must have the same types on both sides"
        )

    salt_expr = (
        f"if({hot.condition}, pmod(hash({identifier(spread_by)}), {hot.pieces}), 0)"
    )
    explode_salts_expr = (
        f"explode(sequence(0, if({hot.condition}, {hot.pieces - 1}, 0)))"
    )
    salted_rows = rows.withColumn(_SALT, F.expr(salt_expr))
    salted_table = table.withColumn(_SALT, F.expr(explode_salts_expr))
    return salted_rows.join(salted_table, [*join_keys, _SALT], how).drop(_SALT)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= sql_conf.autoBroadcastJoinThreshold()


def partition_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, columns))})"
