"""Tokens that stand for values that must not be readable, but must still match."""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(secret: str) -> Callable[[str], Column]:
    """A function of a string column that gives each value's HMAC-SHA-256 under ``secret``, in hexadecimal.

    Equal values have equal tokens wherever the secret is the same; null stays null. This is
    a Python function because a plan made of built-in ones would show the secret in
    ``explain`` and in event logs.
    """
    key = secret.encode()

    @F.udf("string", useArrow=True)
    def token(value: str | None) -> str | None:
        return None if value is None else hmac.digest(key, value.encode(), "sha256").hex()

    return token


def token_lists(secret: str) -> Callable[[str], Column]:
    """Like ``tokens``, for a column of lists of strings."""
    key = secret.encode()

    @F.udf("array<string>", useArrow=True)
    def listed(values: list[str | None] | None) -> list[str | None] | None:
        return None if values is None else [None if v is None else hmac.digest(key, v.encode(), "sha256").hex() for v in values]

    return listed
