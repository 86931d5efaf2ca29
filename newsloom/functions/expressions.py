"""Small helpers for building expressions that are cheap to plan and evaluate."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from one JSON string; `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` or its lambdas use it."""
    return F.transform(F.array(value), func)[0]


def unpack(struct: Column) -> Column:
    """Expand an expensive struct into one column per field, evaluating it once per row.

    Catalyst pushes filters below a plain projection by duplicating its expression for every field
    they reference. Using a generator prevents that predicate pushdown.
    """
    return F.inline(F.array(struct))


def explode_computed(column: str) -> Column:
    """Explode a computed array column without evaluating it twice.

    Given a bare column, Catalyst infers a non-empty filter that recomputes each array.
    """
    return F.explode(bind(F.col(column), lambda x: x))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null or empty. Whitespace counts as content."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )
