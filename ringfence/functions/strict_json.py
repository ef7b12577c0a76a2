"""Strict JSON parsing that distinguishes missing, null, wrongly typed and malformed values.

``from_json`` turns all four into NULL, and a filter that silently became NULL would expose every
chunk. VARIANT values preserve the distinction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_object(column: str) -> Column:
    """Parse a column into a map of VARIANT values. Return null unless it is a single JSON object with unique keys.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, which is the second element only if there is no trailing content.
    """
    return expr(
        f"""transform(
              array(try_cast(try_parse_json(concat('[', {column}, ',"', md5({column}), '"]')) AS array<variant>)),
              items -> CASE WHEN try_cast(get(items, 1) AS string) = md5({column})
                            THEN try_cast(get(items, 0) AS map<string, variant>) END)[0]"""
    )


def is_string_sql(variant: str) -> str:
    """Return a SQL predicate that is true for a JSON string and false for anything else, including null."""
    return f"(schema_of_variant({variant}) <=> 'STRING')"
