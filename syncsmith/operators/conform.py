"""Conforming raw extracts to warehouse shape: canonical names, collapsed duplicates, cleansed
values and resolved natural keys.

Every decision here is taken once from the schema while the plan is built; the per-row work is a
single projection of built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncsmith.functions.dates import is_date_like, sanitize_date
from syncsmith.functions.keys import parse_key_text, resolve_keys
from syncsmith.functions.text import decode_utf8, strip_nul, truncate_chars


@dataclass(frozen=True)
class LoadSpec:
    """Per-destination rules of a load.

    ``synonyms`` maps source spellings (any case) to canonical names. ``fallback_keys`` are used
    when the catalog's key list resolves to nothing; when every fallback key is a key, the columns
    in ``drop_when_keyed`` are removed (the destination generates its own id). ``truncate`` maps
    column names (any case) to character limits. ``order_by`` gives extract order, last wins.
    """

    table: str
    synonyms: Mapping[str, str] = field(default_factory=dict)
    fallback_keys: tuple[str, ...] = ()
    drop_when_keyed: tuple[str, ...] = ()
    truncate: Mapping[str, int] = field(default_factory=dict)
    date_columns: tuple[str, ...] | None = None
    order_by: tuple[str, ...] = ("seq",)


# Column synonyms per destination: source spelling -> canonical warehouse name.
SERVICES_SYNONYMS = {
    "servicer_to_performe": "service_to_perform",
    "servicer_to_performm": "service_to_perform",
    "servicer_to_perform": "service_to_perform",
    "service_to_performe": "service_to_perform",
    "km": "kms",
}
INVOICES_SYNONYMS = {
    "client_bussines_name": "client_bussines_name",
    "client_busines_name": "client_bussines_name",
    "client_business_name": "client_bussines_name",
    "client_businness_name": "client_bussines_name",
}

CUSTOMERS = LoadSpec(
    table="customers",
    fallback_keys=("idAgency", "ndClientDMS"),
    drop_when_keyed=("id",),
)
SERVICES = LoadSpec(table="services", synonyms=SERVICES_SYNONYMS)
INVOICES = LoadSpec(table="invoices", synonyms=INVOICES_SYNONYMS)
SPECS = {s.table: s for s in (CUSTOMERS, SERVICES, INVOICES)}


def spec_for(table: str) -> LoadSpec:
    return SPECS.get(table.lower().strip(), LoadSpec(table=table))


def canonical_name(column: str, synonyms: Mapping[str, str]) -> str:
    """What a source column is called in the warehouse; a name without synonym keeps its spelling."""
    return next((name for spelling, name in synonyms.items() if spelling.lower() == column.lower()), column)


def canonicalize_columns(df: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Rename by position; names may repeat afterwards (see ``coalesce_duplicate_columns``)."""
    return df.toDF(*(canonical_name(c, synonyms) for c in df.columns))


def coalesce_duplicate_columns(df: DataFrame) -> DataFrame:
    """One column per name, ignoring case, with the rightmost value that is not NULL.

    The columns are taken from right to left, and each fills the gaps that those of its name have left so far. The
    result stands where the leftmost of them stood. Where their types differ it is text.
    """
    by_place = df.toDF(*map(str, range(len(df.columns))))
    filled: dict[str, tuple] = {}
    for place, field in reversed(list(enumerate(df.schema))):
        value, kind = F.col(str(place)), field.dataType
        if (right := filled.pop(field.name.lower(), None)) is not None:
            if right[1] != kind:
                right, value, kind = (right[0].cast("string"),), value.cast("string"), T.StringType()
            value = F.coalesce(right[0], value)
        filled[field.name.lower()] = (value, kind, field.name)
    return by_place.select(*(value.alias(name) for value, _, name in reversed(filled.values())))


def cleanse(df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Per-cell cleansing in load order: placeholder dates to NULL, bytes decoded, strings cut to
    their limit, then U+0000 removed."""
    limits = {k.lower(): v for k, v in spec.truncate.items()}
    date_cols = (
        {c.lower() for c in spec.date_columns} if spec.date_columns is not None else None
    )
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            c = decode_utf8(c)
        elif isinstance(f.dataType, T.StringType):
            dated = is_date_like(f.name) if date_cols is None else f.name.lower() in date_cols
            if dated:
                c = sanitize_date(c)
        else:
            out.append(c)
            continue
        if f.name.lower() in limits:
            c = truncate_chars(c, limits[f.name.lower()])
        out.append(strip_nul(c).alias(f.name))
    return df.select(*out)


def load_keys(columns: Sequence[str], key_text: str | None, spec: LoadSpec) -> tuple[list[str], list[str]]:
    """Resolve the catalog key text for a destination: (keys, columns to drop)."""
    keys = resolve_keys(columns, parse_key_text(key_text))
    if not keys and spec.fallback_keys:
        keys = resolve_keys(columns, spec.fallback_keys)
    drop: list[str] = []
    if spec.drop_when_keyed and spec.fallback_keys:
        low = {k.lower() for k in keys}
        if all(k.lower() in low for k in spec.fallback_keys):
            by_lower = {c.lower(): c for c in columns}
            drop = [by_lower[d.lower()] for d in spec.drop_when_keyed if d.lower() in by_lower]
            keys = [k for k in keys if k not in drop]
    return keys, drop


def conform(df: DataFrame, spec: LoadSpec, key_text: str | None) -> tuple[DataFrame, list[str]]:
    """Names, duplicates, cleansing and key resolution of one extract: (batch, keys)."""
    df = coalesce_duplicate_columns(canonicalize_columns(df, spec.synonyms))
    df = cleanse(df, spec)
    keys, drop = load_keys(df.columns, key_text, spec)
    if drop:
        df = df.drop(*drop)
    return df, keys
