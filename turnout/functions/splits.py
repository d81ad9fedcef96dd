"""Deterministic train/test splits.

Both splits are functions of a key. Unlike ``randomSplit``, they assign a row to the same set
regardless of task retries or input partitioning, so the training and test sets never overlap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_PERCENT = 80
_ID_MULTIPLIER = 7919


def is_train_by_random_split(row_id: Column, seed: int) -> Column:
    """Sample each row id independently with 80% probability. The seed determines the split."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), row_id), 100) < TRAIN_PERCENT


def is_train_by_key_split(rsvp_id: Column) -> Column:
    """Check whether ``rsvp_id * 7919`` modulo 100 is below 80, keeping a reply's versions in one set.

    The id is reduced modulo 100 before multiplying to avoid 64-bit overflow.
    """
    return F.pmod(rsvp_id, 100) * _ID_MULTIPLIER % 100 < TRAIN_PERCENT
