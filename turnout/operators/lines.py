"""Line-delimited text records, optionally prefixed with their log partition and offset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.schemas import POSITION_COLUMNS

_SEPARATOR = "\t"


def encode_line(text: Column, with_position: bool) -> Column:
    """Build the ``value`` column for text file output."""
    return F.concat_ws(
        _SEPARATOR, *(POSITION_COLUMNS if with_position else ()), text
    ).alias("value")


def decode_lines(lines: DataFrame, with_position: bool) -> DataFrame:
    """Parse ``encode_line`` output into the text (``value``) and any position columns."""
    if not with_position:
        return lines
    parts = F.split("value", _SEPARATOR)
    position_cols = {
        name: parts[i].cast("bigint") for i, name in enumerate(POSITION_COLUMNS)
    }
    return lines.withColumns(position_cols).withColumn(
        "value", parts[len(POSITION_COLUMNS)]
    )
