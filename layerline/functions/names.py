"""Names of the per-key tables and views."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_SUFFIX = "_table"
VIEW_SUFFIX = "_view"
_OUTSIDE_NAME = r"[^a-z0-9_]"
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def key_name(key: str) -> str:
    """Lower-cased key with every character outside a-z, 0-9 and _ made ``_``."""
    return re.sub(_OUTSIDE_NAME, "_", key.lower())


def key_name_col(key: Column) -> Column:
    """``key_name`` as a column expression."""
    return F.regexp_replace(F.lower(key), _OUTSIDE_NAME, "_")


def table_name(key: str) -> str:
    return key_name(key) + TABLE_SUFFIX


def view_name(key: str) -> str:
    return key_name(key) + VIEW_SUFFIX


def check_identifier(name: str) -> str:
    """Returns ``name`` if it is a plain identifier or a dotted pair of them."""
    parts = name.split(".")
    if not 1 <= len(parts) <= 2 or not all(_IDENTIFIER.match(p) for p in parts):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def colliding_names(keys: list[str]) -> dict[str, list[str]]:
    """Table names that two or more of ``keys`` would share."""
    seen: dict[str, list[str]] = {}
    for k in keys:
        seen.setdefault(key_name(k), []).append(k)
    return {n: ks for n, ks in seen.items() if len(ks) > 1}
