"""Access rules that determine which chunks are visible to a request.

Rules are a ``map<string, array<string>>`` from a chunk column to its allowed values, stored in the
``rules`` column. A chunk is allowed if every listed column matches one of its allowed values exactly
(case-sensitive). An empty map allows everything. Ambiguous cases fail closed and grant no access: a
null map, an empty list, a null value, or an unknown chunk column.

A *route* is an equi-join key derived from rules. Rules produce one route per allowed value of their most
selective column, or ``UNRESTRICTED_ROUTE``, and a chunk produces one route per column. An allowed chunk
shares exactly one route with the rules, so joining on routes neither drops nor duplicates it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    transform,
    transform_keys,
    transform_values,
    when,
)

from ringfence.functions.text import digest, apply_renames
from ringfence.settings import ColumnRoles

# Standard columns that rules can reference, most selective first.
RULE_COLUMNS = ("chunk_id", "text_digest", "path", "departments")
RULES_TYPE = "map<string, array<string>>"
UNRESTRICTED_ROUTE = "open"

# Caller-facing filter format: maps each source column to one or more allowed values.
Filters = Mapping[str, str | Sequence[str]]


def empty_rules() -> Column:
    return expr(f"cast(map() AS {RULES_TYPE})")


def rules_from_filters(
    filters: Column | str, roles: ColumnRoles = ColumnRoles()
) -> Column:
    """Convert request filters to rules, mapping source columns to standard names and chunk text to digests."""
    renames = {**roles.to_standard, roles.chunk_text: "text_digest"}
    hashed_filters = transform_values(
        filters,
        lambda name, values: when(
            name == roles.chunk_text, transform(values, digest)
        ).otherwise(values),
    )
    return transform_keys(hashed_filters, lambda name, _: apply_renames(name, renames))


def rules_from_lists(**allowed: str) -> Column:
    """Build rules from array columns of allowed values, keyed by chunk column. A null array adds no restriction."""
    entries = ", ".join(
        f"'{name}', array_distinct(array_compact({values}))"
        for name, values in allowed.items()
    )
    return expr(f"map_filter(map({entries}), (name, allowed) -> allowed IS NOT NULL)")


def build_pushdown_filter(filters: Filters) -> Column:
    """Build a predicate from constant filters that can be pushed down to the file scan."""
    predicate = lit(True)
    for name, values in _normalize_filters(filters).items():
        predicate &= col(name).isin(values)
    return predicate


def filter_literal(filters: Filters) -> Column:
    """Return the filters as a constant map column, in the same format as a parsed request."""
    return from_json(lit(json.dumps(_normalize_filters(filters))), RULES_TYPE)


def is_enforceable(columns: Sequence[str] = RULE_COLUMNS) -> Column:
    """Check that ``rules`` is non-null and every entry is a non-null list for one of ``columns``."""
    valid_count_sql = " + ".join(
        ["0", *(f"int(rules['{name}'] IS NOT NULL)" for name in columns)]
    )
    return expr(f"(cardinality(rules) = {valid_count_sql}) IS TRUE")


def satisfies_rules(columns: Sequence[str] = RULE_COLUMNS) -> Column:
    """Check whether the row's chunk columns satisfy its ``rules``. The result is never null."""
    checks = (
        f"(rules['{name}'] IS NULL OR array_contains(rules['{name}'], `{name}`) IS TRUE)"
        for name in columns
    )
    return is_enforceable(columns) & expr(" AND ".join(["true", *checks]))


def get_query_routes(columns: Sequence[str] = RULE_COLUMNS) -> Column:
    """Return the distinct routes (join keys) that cover every chunk allowed by the row's ``rules``."""
    route_exprs = [
        f"transform(rules['{name}'], value -> concat('{name}=', value))"
        for name in columns
    ]
    return expr(
        f"array_distinct(coalesce({', '.join([*route_exprs, f'array({UNRESTRICTED_ROUTE!r})'])}))"
    )


def get_residual_rules(columns: Sequence[str] = RULE_COLUMNS) -> Column:
    """Return the row's ``rules`` without the routing column's entry, which the route join already enforces."""
    route_column_cases = ", ".join(
        f"CASE WHEN rules['{name}'] IS NOT NULL THEN '{name}' END" for name in columns
    )
    return expr(
        f"map_filter(rules, (name, allowed) -> NOT name <=> coalesce({route_column_cases}))"
    )


def offered_route(column: str) -> Column:
    """Return the chunk-side route (join key) for ``column``, or null if the value is null."""
    return expr(f"concat('{column}=', `{column}`)")


def _normalize_filters(filters: Filters) -> dict[str, list[str]]:
    normalized = {
        name: [allowed] if isinstance(allowed, str) else list(allowed)
        for name, allowed in filters.items()
    }
    if not all(
        isinstance(value, str) for values in normalized.values() for value in values
    ):
        raise TypeError(f"Filter values must be strings, got {filters!r}")
    return normalized
