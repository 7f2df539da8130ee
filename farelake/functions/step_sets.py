"""Represent a search's steps as bitsets, each covering 64 consecutive steps.

Adding a step is idempotent, so aggregating into bitsets deduplicates readings before the shuffle
and uses only one bit per reading.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    floor,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

_BITSET_SIZE = 64


def set_no(step: Column) -> Column:
    """Return the index of the bitset that a step belongs to."""
    return floor(step / _BITSET_SIZE).cast("int")


def collect_steps(step: Column) -> Column:
    """Aggregate non-null steps into a bitset. All steps must have the same `set_no`."""
    mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(step, _BITSET_SIZE))
    return zeroifnull(bit_or(mask))


def possible_steps(set_index: Column) -> Column:
    """Return an array of all steps covered by the bitset at `set_index`."""
    return sequence(
        set_index * _BITSET_SIZE, set_index * _BITSET_SIZE + (_BITSET_SIZE - 1)
    )


def has_step(bitset: Column, step: Column) -> Column:
    """Return whether `bitset` contains `step`, which must be within the range it covers."""
    return bit_get(bitset, pmod(step, _BITSET_SIZE)) == 1
