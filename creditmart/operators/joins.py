"""Skew-aware joins for tables dominated by a hot key, such as a fleet account.

Adaptive query execution (AQE) cannot split skewed partitions on the right side of a left join or in
a chain of joins that share one shuffle, and the feature stores need both. Hot keys are therefore
detected by a count over just the key columns, then salted.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType

from creditmart.operators.columns import select_features
from creditmart.operators.filters import filter_not_null
from creditmart.schemas import INT, build_schema
from creditmart.session import create_literal_df

ROWS_PER_KEY_SETTING = "spark.creditmart.join.rowsPerKey"
ROWS_PER_KEY = 100_000

# Salt only the most skewed keys to limit the broadcast size. Any other key accounts for less than
# 1 / MAX_HOT_KEYS of the work and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 4096

# Number of 64-bit words in the key bitmap, which limits its broadcast size.
BITMAP_WORDS = 1 << 19


class HotKey(NamedTuple):
    """A skewed key, salted into `parts` buckets on `split_side` and replicated on other sides."""

    values: Sequence
    parts: int
    split_side: Literal["base", "many"]


def join_on_keys(
    base: DataFrame,
    keys: Sequence[str],
    *,
    many: DataFrame | None = None,
    lookups: Sequence[DataFrame] = (),
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join tables to `base` on the same `keys`, shuffling each of them at most once.

    `base` and `many` may contain duplicate keys; each of `lookups` must be unique on `keys`. Null
    keys never match. The result has the same rows as unsalted joins, with the columns of `base`
    first. Lookups grow with key cardinality even when their files are small, so they are never
    broadcast.
    """
    lookups = [lookup_df.hint("merge") for lookup_df in lookups]
    right_dfs = [df for df in (many, *lookups) if df is not None]
    right_columns = [
        name for df in right_dfs for name in df.columns if name not in keys
    ]
    hot_keys = _find_hot_keys(base, many, keys) if right_dfs else []

    if hot_keys:
        joined_df = _salted_join(base, keys, many, lookups, how, hot_keys)
    else:
        joined_df = reduce(
            lambda rows, df: rows.join(df, list(keys), how), right_dfs, base
        )
    return select_features(joined_df, base.columns + right_columns)


def prefilter_by_keys(
    rows: DataFrame, base: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to those whose `keys` may occur in `base`, without shuffling `rows`.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), so their types must match
    on both sides. More keys in `base` mean more false positives for the subsequent join to drop.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = base.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def _find_hot_keys(
    base: DataFrame, many: DataFrame | None, keys: Sequence[str]
) -> list[HotKey]:
    """Find keys above the rows-per-key threshold and mark each to be split on its larger side."""
    max_rows_per_key = int(
        base.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(ROWS_PER_KEY))
    )
    keys_df = base.select(*keys, lit(True).alias("_is_base"))
    if many is not None:
        keys_df = keys_df.union(filter_not_null(many, *keys).select(*keys, lit(False)))

    base_count = count_if("_is_base")
    many_count = count_if(~col("_is_base"))
    # Unmatched rows are still shuffled and sorted, so an empty side counts as one row.
    estimated_rows = greatest(base_count, lit(1.0)) * greatest(many_count, lit(1.0))
    hot_key_stats = (
        keys_df.groupBy(*keys)
        .agg(
            estimated_rows.alias("_rows"),
            when(base_count >= many_count, "base").otherwise("many"),
        )
        .filter(col("_rows") > max_rows_per_key)
        .orderBy(desc("_rows"))
        .take(MAX_HOT_KEYS)
    )
    return [
        HotKey(
            key_values,
            min(math.ceil(row_count / max_rows_per_key), MAX_SALT_BUCKETS),
            split_side,
        )
        for *key_values, row_count, split_side in hot_key_stats
    ]


def _salted_join(
    base: DataFrame,
    keys: Sequence[str],
    many: DataFrame | None,
    lookups: Sequence[DataFrame],
    how: str,
    hot_keys: Sequence[HotKey],
) -> DataFrame:
    salted_keys = [*keys, "_salt"]
    # AQE sizes partitions by join input rather than output, so it would coalesce the salt buckets.
    # An explicit partition count prevents this.
    num_partitions = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = _salt(base, "base", keys, hot_keys).repartition(
        num_partitions, *salted_keys
    )
    if many is not None:
        right_df = (
            _salt(many, "many", keys, hot_keys)
            .drop("_copied")
            .repartition(num_partitions, *salted_keys)
        )
        joined_df = joined_df.join(
            right_df.withColumn("_matched", lit(True)), salted_keys, how
        )
        # A replicated base row matches in at least one bucket, so drop its unmatched replicas.
        joined_df = joined_df.filter(col("_matched") | ~col("_copied"))
    for lookup_df in lookups:
        joined_df = joined_df.join(
            _salt(lookup_df, "lookup", keys, hot_keys).drop("_copied"), salted_keys, how
        )
    return joined_df


def _salt(
    rows: DataFrame, side: str, keys: Sequence[str], hot_keys: Sequence[HotKey]
) -> DataFrame:
    """Add `_salt`, assigning a hot key's row to one bucket on its split side, otherwise to all."""
    key_types = {f"_hot_{key}": rows.schema[key].dataType for key in keys}
    hot_keys_df = create_literal_df(
        rows.sparkSession,
        [(*key.values, key.parts, key.split_side != side) for key in hot_keys],
        build_schema(**key_types, _parts=INT, _copied=BooleanType()),
    )
    is_split_side = any(key.split_side == side for key in hot_keys)
    join_conditions = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    salts = when(col("_copied"), sequence(lit(0), col("_parts") - 1)).otherwise(
        array(pmod("_scatter", "_parts"))
    )
    return (
        (_add_salt_hash(rows) if is_split_side else rows.withColumn("_scatter", lit(0)))
        .join(broadcast(hot_keys_df), join_conditions, "left")
        .fillna({"_parts": 1, "_copied": False})
        .withColumn("_salt", explode(salts))
        .drop("_scatter", "_parts", *key_types)
    )


def _add_salt_hash(rows: DataFrame) -> DataFrame:
    """Add `_scatter`, a hash of a unique row ID, so even exact duplicates spread across buckets.

    Rows are sorted by content before IDs are assigned. Otherwise, a retried task could read them in
    a different order and assign different salts, dropping or duplicating rows.
    """
    sorted_df = rows.sortWithinPartitions(xxhash64(*rows.columns), *rows.columns)
    return sorted_df.withColumn("_scatter", F.hash(monotonically_increasing_id()))
