"""Job settings, declared as dataclass fields and used to generate the CLI."""

from dataclasses import MISSING, Field, dataclass, field, fields
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession


def setting(description: str, default: Any = MISSING) -> Any:
    """Declare a keyword-only job setting, which is required unless it has a default."""
    return field(default=default, kw_only=True, metadata={"description": description})


def output(description: str, default: Any = MISSING) -> Any:
    """Declare a job setting that specifies an output location."""
    metadata = {"description": description, "is_output": True}
    return field(default=default, kw_only=True, metadata=metadata)


def get_setting_choices(setting_field: Field) -> tuple | None:
    """Return the allowed values of a ``Literal`` setting, or None for other types."""
    return (
        get_args(setting_field.type)
        if get_origin(setting_field.type) is Literal
        else None
    )


@dataclass
class Job:
    """Base class for jobs that can be run from Python or the command line."""

    spark: SparkSession

    def __post_init__(self) -> None:
        for setting_field in fields(self):
            choices = get_setting_choices(setting_field)
            if choices and getattr(self, setting_field.name) not in choices:
                raise ValueError(f"{setting_field.name} must be one of {choices}")

    def run(self) -> Any:
        raise NotImplementedError
