"""Column expressions for parsing URLs, tolerant of malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Host and path are empty if ``://`` is missing."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))
