"""String column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def trim_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of true conditions, comma-separated in order, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def decode_path(uri: Column | str) -> Column:
    """Decode a percent-encoded file URI. Unlike in form encoding, a plus sign is literal."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)
