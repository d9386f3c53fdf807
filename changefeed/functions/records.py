"""Column builders for change records and nested values.

All of them return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation and cost nothing beyond the projection they sit in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT = "INSERT"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def typed_null(like: Column) -> Column:
    """A null of the same type as ``like`` (not ``void``, which some formats reject)."""
    return F.when(F.lit(False), like)


def change_record(value: Column | str, operation: str = INSERT) -> Column:
    """Wrap any value as ``{operation, newValue, oldValue}``.

    Nothing is compared with earlier values: ``oldValue`` is always a typed null,
    and a null ``value`` keeps the wrapper, so its JSON is ``{"operation":"INSERT"}``.
    """
    value = _as_column(value)
    return F.struct(
        F.lit(operation).alias("operation"),
        value.alias("newValue"),
        typed_null(value).alias("oldValue"),
    )


def nest_columns(fields: Mapping[str, Column | str]) -> Column:
    """Pack columns into one struct, renaming them: ``{new_name: source}``.

    A row whose fields are all null gives a struct of nulls (``{}`` in JSON), not null.
    """
    return F.struct(*[_as_column(src).alias(name) for name, src in fields.items()])


def tagged_lines(
    lines: Sequence[tuple[str, Column | str]],
    tag_field: str,
    value_field: str,
) -> Column:
    """An ordered array of ``{tag_field: tag, value_field: value}``, skipping null values.

    Empty and blank strings count as present. Each kept value keeps its own tag, so a
    lone second line stays tagged as the second. Both null gives ``[]``, never null.
    """
    # One single-element or empty array per line, concatenated: unlike a lambda
    # filter, every step here stays inside whole-stage code generation.
    parts = [
        F.array_repeat(
            F.struct(F.lit(tag).alias(tag_field), _as_column(value).alias(value_field)),
            F.when(_as_column(value).isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        )
        for tag, value in lines
    ]
    return F.concat(*parts)


def key_pairs(keys: Sequence[tuple[str, Column | str]], name_field: str = "keyField",
              value_field: str = "keyValue") -> Column:
    """An array of ``{name_field: name, value_field: value}`` business keys, in order."""
    return F.array(
        *[F.struct(F.lit(name).alias(name_field), _as_column(v).alias(value_field)) for name, v in keys]
    )
