"""Array helpers for higher-order expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A column used inside a lambda is evaluated again for every element, and
    the optimizer inlines projected columns into lambdas; binding through a
    one-element ``transform`` keeps an expensive array (such as a sentence's
    morphemes) computed once per row.
    """
    return F.transform(F.array(value), body)[0]
