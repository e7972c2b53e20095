"""Lookups and filters over one table.

Equality is SQL ``=``: a null argument matches nothing. Values are bound as
typed literals, never pasted into SQL text, and each filter reaches the
Parquet scan as a pushed predicate.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation
from typing import Any, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _typed_literal(value: Any, dtype: T.DataType) -> Any:
    """Convert ``value`` to ``dtype``'s Python form, or return ``_NO_MATCH``.

    A value that cannot be represented exactly in the column's type can equal
    no stored value, so it matches nothing rather than raising or being
    truncated (2.5 never matches id 2).
    """
    if value is None:
        return None
    if isinstance(dtype, _INTEGRAL):
        if isinstance(value, bool):
            return int(value)
        if isinstance(value, int):
            return value
        try:
            number = Decimal(str(value).strip())
        except InvalidOperation:
            return _NO_MATCH
        if not number.is_finite() or number != number.to_integral_value():
            return _NO_MATCH
        return int(number)
    if isinstance(dtype, _FRACTIONAL):
        try:
            return float(value)
        except (TypeError, ValueError):
            return _NO_MATCH
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return value if isinstance(value, str) else str(value)
    return value


_NO_MATCH = object()


def _equals(df: DataFrame, column: str, value: Any) -> Column:
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}; table has {df.columns}")
    literal = _typed_literal(value, df.schema[column].dataType)
    if literal is None or literal is _NO_MATCH:
        return F.lit(False)
    return F.col(column) == F.lit(literal)


def where_equals(df: DataFrame, pairs: dict[str, Any]) -> DataFrame:
    """Rows where every ``column = value`` pair holds (an AND of equalities)."""
    if not pairs:
        raise ValueError("where_equals needs at least one column = value pair")
    condition = None
    for column, value in pairs.items():
        term = _equals(df, column, value)
        condition = term if condition is None else condition & term
    return df.filter(condition)


def where_expr(df: DataFrame, predicate: str) -> DataFrame:
    """Rows satisfying one Spark SQL boolean expression from a trusted caller.

    The expression may use any built-in function and subqueries over
    registered views. Untrusted values belong in :func:`where_equals`.
    """
    if not isinstance(predicate, str) or not predicate.strip():
        raise ValueError("where_expr needs a non-empty SQL boolean expression")
    return df.filter(F.expr(predicate))


def where(df: DataFrame, condition: dict[str, Any] | str) -> DataFrame:
    """Filter by a mapping of equalities or by a SQL predicate string."""
    if isinstance(condition, dict):
        return where_equals(df, condition)
    if isinstance(condition, str):
        return where_expr(df, condition)
    raise TypeError("condition must be a dict of column values or a SQL string")


def find_by_id(df: DataFrame, id_value: Any) -> DataFrame:
    """Primary-key lookup: the rows whose ``id`` equals ``id_value``."""
    return where_equals(df, {"id": id_value})


def find_by_fields(
    df: DataFrame, fields: Sequence[str], values: Sequence[Any] | DataFrame
) -> DataFrame:
    """All rows whose ``fields`` equal the given values.

    ``values`` is either one tuple of literals, paired with ``fields`` by
    position, or a DataFrame of key tuples whose columns are named as
    ``fields``; each row of ``df`` is returned at most once however many tuples
    it matches, and a null on either side never matches.
    """
    fields = list(fields)
    if not fields:
        raise ValueError("find_by_fields needs at least one field")
    if len(set(fields)) != len(fields):
        raise ValueError(f"repeated field in {fields}")
    unknown = [f for f in fields if f not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    if isinstance(values, DataFrame):
        # Distinct keys first: a tuple repeated in a third of the batch is
        # combined map-side instead of landing in one join task.
        keys = values.select(*fields).dropna().distinct()
        return df.join(keys, on=fields, how="left_semi").select(*df.columns)
    values = list(values)
    if len(values) != len(fields):
        raise ValueError(f"{len(fields)} fields but {len(values)} values")
    return where_equals(df, dict(zip(fields, values)))


def find_by_name(users: DataFrame, fname: Any, lname: Any) -> DataFrame:
    """The single first user (lowest id) with exactly this first and last name."""
    return where_equals(users, {"fname": fname, "lname": lname}).orderBy("id").limit(1)


def find_by_name_batch(users: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve many ``(fname, lname)`` pairs to the lowest matching user id.

    Pairs with a null part or without a match give no row.
    """
    wanted = names.select("fname", "lname").dropna().distinct()
    first = users.dropna(subset=["fname", "lname"]).groupBy("fname", "lname").agg(
        F.min("id").alias("user_id")
    )
    return wanted.join(first, on=["fname", "lname"], how="inner").select(
        "fname", "lname", "user_id"
    )


def questions_by_author(questions: DataFrame, author_id: Any) -> DataFrame:
    """Questions written by one user, whether or not the user exists."""
    return where_equals(questions, {"author_id": author_id})


def replies_by_user(replies: DataFrame, user_id: Any) -> DataFrame:
    """Replies written by one user, at any depth and in any question."""
    return where_equals(replies, {"user_id": user_id})


def replies_by_question(replies: DataFrame, question_id: Any) -> DataFrame:
    """Replies to one question at every depth, as a flat list."""
    return where_equals(replies, {"question_id": question_id})
