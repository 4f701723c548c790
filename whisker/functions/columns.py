"""Column expressions shared by the jobs: path handling, text tokenizing
and hash-based draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORPUS_PREFIX = "/corpus/"


def is_image_file(path: Column) -> Column:
    """An image file ends in '.png', compared case-sensitively."""
    return path.endswith(".png")


def image_id_of(path: Column) -> Column:
    """The path after the leading '/corpus/'."""
    return F.when(path.startswith(CORPUS_PREFIX),
                  F.substring(path, len(CORPUS_PREFIX) + 1, 1 << 30)).otherwise(path)


def folder_of(path: Column) -> Column:
    """The first path segment after '/corpus/', e.g. 'faces' or 'scenes'."""
    return F.split(image_id_of(path), "/", 2).getItem(0)


def segment_after(path: Column, marker: str) -> Column:
    """The path segment that follows `marker` (e.g. '/features/')."""
    return F.split(F.substring_index(path, marker, -1), "/", 2).getItem(0)


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def trim_space(value: Column) -> Column:
    """Strip leading and trailing white space, including '\\r' and tabs."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def tokens(value: Column) -> Column:
    """Split trimmed text on runs of spaces or tabs."""
    return F.split(trim_space(value), r"[ \t]+")


def unit_draw(seed: int | str, salt, key: Column) -> Column:
    """Repeatable uniform draw in [0, 1): first 8 hex digits of
    md5('<seed>:<salt>:<key>') as an integer, divided by 2^32."""
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    text = F.concat(F.lit(f"{seed}:"), salt_col.cast("string"), F.lit(":"), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
