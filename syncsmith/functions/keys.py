"""Key lists: splitting catalog text and resolving names against a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncsmith.functions.common import trim_ws


def split_key_list(c: Column) -> Column:
    """Comma text to an array: items trimmed, empty items dropped, order and repeats kept."""
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","), trim_ws)
    return F.filter(items, lambda x: x != "")


def parse_key_text(text: str | None) -> list[str]:
    """The same rule for a key list held on the driver (catalog metadata, not data)."""
    return [s.strip() for s in (text or "").split(",") if s.strip()]


def resolve_keys(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """The columns that a key list means, in list order and each once.

    An item means the column of exactly its spelling or else the first that differs in case only. Items
    without such a column, blank ones included, are left out.
    """

    def meant(item: str) -> str | None:
        alike = [c for c in columns if c.lower() == item.lower()]
        return min(alike, key=lambda c: c != item, default=None)

    return list(dict.fromkeys(c for c in map(meant, map(str.strip, keys)) if c))
