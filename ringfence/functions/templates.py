"""Text templates with ``{name}`` placeholders, rendered from columns."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit


def render_template(template: str, **values: Column) -> Column:
    """Render the template in a single pass, so braces inside substituted values are preserved.

    Null values render as empty strings. ``{{`` and ``}}`` are literal braces.
    """
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in values or format_spec or conversion:
            raise ValueError(
                f"Template {template!r} may only use the plain placeholders {sorted(values)}"
            )
        parts.append(coalesce(values[name], lit("")))
    return concat(*parts)


def split_at_placeholder(template: str, name: str) -> tuple[str, str]:
    """Return the literal text before and after the template's only placeholder."""
    prefix, _, suffix = template.format(**{name: "\0"}).partition("\0")
    return prefix, suffix
