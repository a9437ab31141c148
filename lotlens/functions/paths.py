"""Column expressions for parsing relative photo paths: ``.../archive/<class>/[<subclass>/]<file>``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    right,
    substr,
    substring_index,
    when,
)

# Archive naming conventions: photo extensions, the parent of the class folders, and the class for files outside it.
PHOTO_EXTENSIONS = (".png", ".jpg", ".jpeg")
ANCHOR_DIR = "archive"
UNKNOWN_CLASS = "desconocido"


def has_extension(
    path: Column | str, extensions: Sequence[str] = PHOTO_EXTENSIONS
) -> Column:
    """Check whether the path ends with one of the extensions, ignoring case."""
    suffix = right(path, lit(max(map(len, extensions))))
    return suffix.rlike(rf"(?i)(?:{'|'.join(map(re.escape, extensions))})\z")


def path_after_anchor(path: Column | str, anchor: str = ANCHOR_DIR) -> Column:
    """Return the part of the path after the first folder named ``anchor``, or null if there is no such folder."""
    start = instr(concat(lit("/"), path), f"/{anchor}/")
    return when(start > 0, substr(path, start + len(anchor) + 1))


def class_from_path(
    path: Column | str, anchor: str = ANCHOR_DIR, default: str = UNKNOWN_CLASS
) -> Column:
    """Return the path segment after the anchor, even if it is the file name, or ``default`` if there is no anchor."""
    return coalesce(
        substring_index(path_after_anchor(path, anchor), "/", 1), lit(default)
    )


def is_in_class_folder(path: Column | str, anchor: str = ANCHOR_DIR) -> Column:
    """Check whether the file is under a class folder, at any depth."""
    return coalesce(path_after_anchor(path, anchor).contains("/"), lit(False))


def file_name(path: Column | str) -> Column:
    """Return the last segment of the path."""
    return substring_index(path, "/", -1)
