"""Helpers for comparing storage paths, since file listings and table metadata use different URI schemes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    url_decode,
)


def plain_path(path: Column | str) -> Column:
    """Remove the leading URI scheme, colon and following slashes from a path."""
    return regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.\-]*:/+", "")


def normalize_folder(location: Column | str) -> Column:
    """Remove the URI scheme and trailing slashes from a folder path."""
    return rtrim(plain_path(location), lit("/"))


def path_depth(path: Column | str) -> Column:
    """Count the slash-separated segments of a path."""
    return array_size(split(path, "/"))


def from_uri(uri: Column | str) -> Column:
    """Percent-decode a path or name, preserving plus signs, which form decoding would turn into spaces."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def parent_folder(path: Column | str) -> Column:
    return regexp_replace(path, "/[^/]*$", "")
