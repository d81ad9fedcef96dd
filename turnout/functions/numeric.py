"""Numeric column expressions for logistic regression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite, using a range check for Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def sigmoid(margin: Column) -> Column:
    """Convert a margin to the probability of the positive class."""
    return 1.0 / (1.0 + F.exp(-margin))


def total_log_loss(margin: Column, n_pos: Column, n_neg: Column) -> Column:
    """Sum the log loss of examples with the same margin. Numerically stable for large margins."""
    log_term = F.log1p(F.exp(-F.abs(margin))) * (n_pos + n_neg)
    return log_term + F.when(margin > 0, n_neg * margin).otherwise(-n_pos * margin)
