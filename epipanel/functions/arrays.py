"""Helpers for higher-order array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Referring to an expensive column (a parsed document, say) inside the
    lambda of ``transform`` or ``filter`` lets the optimizer inline its whole
    expression there, where it is then recomputed for every array element.
    Binding it first through a one-element ``transform`` keeps it a single
    evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
