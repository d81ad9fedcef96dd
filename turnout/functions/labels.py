"""Batch and online labelling rules, and text serialization of labelled points and predictions.

The rules agree only on "yes" and "no". Any other response, such as "waitlist", is positive for
batch training and negative for online learning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_label(response: Column) -> Column:
    """Return 0 for exactly "no", 1 for any other string, and null for a null response."""
    return (response != "no").cast("double")


def online_label(response: Column) -> Column:
    """Return 1 for exactly "yes" and 0 for anything else, including null."""
    return response.eqNullSafe("yes").cast("double")


LABEL_RULES = {"batch": batch_label, "online": online_label}


def format_point(label: Column, lat: Column, lon: Column) -> Column:
    """Format a point as ``(label,[lat,lon])``, with enough precision to round-trip the doubles."""
    return F.concat(F.lit("("), label, F.lit(",["), lat, F.lit(","), lon, F.lit("])"))


def parse_point(text: Column) -> Column:
    """Parse ``(label,[lat,lon])`` into a struct of label, group_lat and group_lon."""
    tokens = F.split(F.translate(text, "()[]", ""), ",")
    field_names = ("label", "group_lat", "group_lon")
    return F.struct(
        *(tokens[i].cast("double").alias(name) for i, name in enumerate(field_names))
    )


def format_prediction(label: Column, prediction: Column) -> Column:
    """Format a true label and its prediction as ``(label,prediction)``."""
    return F.concat(F.lit("("), label, F.lit(","), prediction, F.lit(")"))


def parse_prediction(text: Column) -> Column:
    """Parse ``(label,prediction)`` into a struct of label and prediction."""
    tokens = F.split(F.btrim(text, F.lit("()")), ",")
    field_names = ("label", "prediction")
    return F.struct(
        *(tokens[i].cast("double").alias(name) for i, name in enumerate(field_names))
    )
