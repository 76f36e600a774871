"""The placeholder-date rule written as DuckDB SQL, shared by the reference queries."""


def placeholder_date_sql(v: str) -> str:
    """The placeholder-date rule in DuckDB SQL, for one text expression."""
    s = f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"({v} IS NOT NULL AND ({s} = '' OR starts_with({s}, '0000-00-00') OR (length({s}) >= 10 "
        f"AND substr({s}, 5, 1) = '-' AND substr({s}, 8, 1) = '-' AND NOT coalesce("
        f"regexp_full_match(substr({s}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({s}, 1, 4) <> '0000' "
        f"AND try_strptime(substr({s}, 1, 10), '%Y-%m-%d') IS NOT NULL, false))))"
    )


def sanitized_date_sql(v: str) -> str:
    return f"CASE WHEN {placeholder_date_sql(v)} THEN NULL ELSE {v} END"
