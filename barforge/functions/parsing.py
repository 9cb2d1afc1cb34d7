"""Column expressions that parse exported text into typed values.

Exchange dumps and CSV exports carry numbers and times as text.  Parsing is
strict: a number is decimal or exponent notation after trimming white space and
must be finite; anything else (blank, ``NaN``, words, ``-``, grouped digits,
``1.2.3``) becomes NULL, so a caller can both coerce and detect bad cells.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

WHITE_SPACE = " \t\n\r\v\f\u00a0"

# Accepted bar-time text: 'YYYY-MM-DD HH:MM:SS' with a space or a 'T'.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to a finite double, or NULL when the text is not a finite number."""
    text = F.btrim(_col(c), F.lit(WHITE_SPACE))
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(NUMBER_PATTERN) & finite, value)


def parse_time_text(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (space or 'T') read as a UTC timestamp, else NULL."""
    text = _col(c)
    parsed = F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(text.rlike(TIME_TEXT_PATTERN), parsed)


def epoch_millis_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (NULL stays NULL)."""
    return F.timestamp_millis(_col(c))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_stem(path: Column | str, extensions: tuple[str, ...] = ("json", "csv")) -> Column:
    """File name without its final extension, case kept (``.../ABCUSDT.json`` -> ``ABCUSDT``)."""
    pattern = r"\.(" + "|".join(extensions) + r")$"
    return F.regexp_replace(file_name(path), pattern, "")


def parent_folder(path: Column | str) -> Column:
    """The path up to (not including) its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def path_below(folder: str) -> Column:
    """Path below ``folder`` of the file that a row was read from (file readers only)."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # A path may or may not repeat the scheme and host of the folder it was found under.
    below = F.split(path, F.lit(re.escape(re.sub(r"^[a-zA-Z0-9]+:/*", "/", folder).rstrip("/")) + "/"), 2)
    return F.element_at(below, -1)
