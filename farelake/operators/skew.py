"""Join and grouping helpers for data with skewed keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from farelake.scratch import materialize, materialize_with_metrics

# Maximum in-memory size, in bytes, of a broadcast join side.
BROADCAST_BYTES = 32 * 2**20

_BUCKETS_PER_PARTITION = 64
_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 32
_FILTER_WORD_BYTES = 5 * _FIELD_BYTES + _HASH_ENTRY_BYTES
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def _estimate_row_bytes(fields: list[tuple[Column, DataType]]) -> Column:
    """Estimate the size in bytes of `fields` as an uncompressed Spark row."""
    size = lit(_FIELD_BYTES * (len(fields) + 1)).cast("long")
    for value, kind in fields:
        if isinstance(kind, _VARIABLE_WIDTH):
            size += coalesce(_estimate_variable_length_bytes(value, kind), lit(0))
    return size


def _estimate_variable_length_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return _estimate_row_bytes(
            [(value[field.name], field.dataType) for field in kind]
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _estimate_row_bytes(
            [(map_keys(value), keys_type), (map_values(value), values_type)]
        )
    if not isinstance(kind, ArrayType):
        return octet_length(value)
    if not isinstance(kind.elementType, _VARIABLE_WIDTH):
        return array_size(value).cast("long") * _FIELD_BYTES
    zero = lit(0).cast("long")
    return aggregate(
        value, zero, lambda acc, x: acc + _estimate_row_bytes([(x, kind.elementType)])
    )


def _estimate_hash_table_bytes(df: DataFrame, key: list[str]) -> Column:
    """Estimate the in-memory size of a join side when it is broadcast.

    File size is a poor proxy because similar wide rows can compress by a factor of 100.
    """
    fields = {field.name: (col(field.name), field.dataType) for field in df.schema}
    entry_bytes = (
        _estimate_row_bytes([*fields.values(), *(fields[name] for name in key)])
        + _HASH_ENTRY_BYTES
    )
    return F.sum(entry_bytes)


def can_broadcast(df: DataFrame, key: list[str]) -> bool:
    """Return whether a stored table's estimated hash table size is within the broadcast threshold."""
    return (
        df.agg(_estimate_hash_table_bytes(df, key)).first()[0] or 0
    ) <= BROADCAST_BYTES


def _materialize_join_side(df: DataFrame, key: list[str]) -> tuple[DataFrame, bool]:
    """Materialize a join side and return it with whether it is small enough to broadcast."""
    materialized, metrics = materialize_with_metrics(
        df, size=_estimate_hash_table_bytes(df, key)
    )
    return materialized, (metrics["size"] or 0) <= BROADCAST_BYTES


def size_aware_join(
    rows: DataFrame, right: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join on an unskewed key, broadcasting `right` if it is small and using sort-merge otherwise."""
    right, is_small = _materialize_join_side(right, key)
    return rows.join(right.hint("broadcast" if is_small else "merge"), key, how)


def join_skewed(
    rows: DataFrame,
    per_key: DataFrame,
    key: list[str],
    spread_by: str,
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    `per_key` is materialized, measured and broadcast if it is small. Otherwise, keys that would
    overflow a shuffle partition are salted with a hash of `spread_by`, and the matching `per_key`
    rows are replicated for each salt. Either way, the result is the same as a plain join.

    Detecting hot keys takes an extra pass over `rows`. Set `costly` to materialize them first.
    """
    per_key, is_small = _materialize_join_side(per_key, key)
    if is_small:
        return rows.join(broadcast(per_key), key, how)

    rows = materialize(rows) if costly else rows
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Count and salt by hash bucket so the counts table stays small regardless of key cardinality.
    bucket = pmod(xxhash64(*key), lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_sizes = materialize(rows.groupBy(bucket.alias("_bucket")).count())
    num_salts = ceil(
        col("count") / bucket_sizes.agg(F.sum("count")).first()[0] * num_partitions
    )
    # Safe to broadcast: fewer than `num_partitions` buckets can exceed the average partition size.
    hot_buckets = bucket_sizes.select("_bucket", num_salts.alias("_shares")).filter(
        col("_shares") > 1
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_bucket", bucket).join(
            broadcast(hot_buckets), "_bucket", "left"
        )
        return joined.fillna({"_shares": 1}).drop("_bucket")

    row_salt = pmod(xxhash64(spread_by), col("_shares"))
    all_salts = explode(sequence(lit(0), col("_shares") - 1))
    salted = with_salt_count(rows).withColumn("_salt", row_salt).drop("_shares")
    replicated = with_salt_count(per_key).withColumn("_salt", all_salts).drop("_shares")
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether their 64-bit hash column `name` may be in `hashes` or definitely isn't.

    `rows` is not shuffled: `hashes` is reduced to a Bloom filter that always fits in a broadcast.
    The false positive rate grows with the number of hashes, so an exact check must follow.
    """
    # The low 24 bits of a hash select four bits in a filter word; the remaining bits select the word.
    num_words = max(BROADCAST_BYTES // _FILTER_WORD_BYTES, 1)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(name, 24), lit(num_words)).alias("_word")
    bit_positions = (
        shiftright(name, shift).bitwiseAND(63).cast("int") for shift in range(0, 24, 6)
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = materialize(
        hashes.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    joined = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_contain).select(rows.columns), joined.filter(
        ~might_contain
    ).select(rows.columns)


def with_salt(
    rows: DataFrame, key: str, spread_by: str, row_weight: Column
) -> DataFrame:
    """Add a salt column, `part`, that splits each key's rows into groups small enough to collect.

    `row_weight` is the fraction of a group that a row fills. Rows are assigned by hashing `spread_by`.
    """
    salt_counts = rows.groupBy(key).agg(
        greatest(ceil(F.sum(row_weight)), lit(1)).alias("part")
    )
    joined = join_skewed(rows, salt_counts, [key], spread_by)
    return joined.withColumn("part", pmod(xxhash64(spread_by, key), col("part")))
