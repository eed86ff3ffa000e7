"""Build, parse and validate external document identifiers: ``class:name`` keys and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = ":"

# Document paths are pack/class/name, relative to the corpus root.
DOCUMENT_PATH_PATTERN = r"\A[^/]+/[^/]+/[^/]+\z"
HIDDEN_SEGMENT_PATTERN = r"(\A|/)[._]"


def build_record_key(label: Column | str, name: Column | str) -> Column:
    """Build a packed record's ``label:name`` key, where ``name`` is a document name or term."""
    return F.concat(label, F.lit(KEY_SEPARATOR), name)


def key_label(key: Column | str) -> Column:
    """Return the substring before the first colon, or the whole key if it has no colon."""
    return F.substring_index(key, KEY_SEPARATOR, 1)


def key_name(key: Column | str) -> Column:
    """Return everything after the first colon, or the whole key if it has no colon."""
    return F.substr(key, F.instr(key, KEY_SEPARATOR) + 1)


def label_validation_error(label: Column) -> Column:
    """Return the reason a label cannot round-trip through a key, or null if it is valid."""
    return F.when(label.isNull(), "null_label").when(
        label.contains(KEY_SEPARATOR), "colon_in_label"
    )


def path_problem(path: Column) -> Column:
    """Return the reason a corpus file is skipped, or null if it has a valid document path."""
    return (
        F.when(~path.rlike(DOCUMENT_PATH_PATTERN), "wrong_depth")
        .when(path.rlike(HIDDEN_SEGMENT_PATTERN), "hidden")
        .when(path.contains(KEY_SEPARATOR), "colon")
    )


def parse_document_path(path: Column | str) -> list[Column]:
    """Split a document path into ``pack``, ``label`` and ``doc_name`` columns."""
    return [
        F.split_part(path, F.lit("/"), F.lit(position)).alias(name)
        for position, name in enumerate(("pack", "label", "doc_name"), start=1)
    ]
