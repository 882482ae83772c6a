"""Lookups against small literal maps, evaluated as native map expressions."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.config import COUNTRY_SPELLINGS


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A ``map<string,string>`` literal built from a Python mapping."""
    items: list[Column] = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def canonical_country(lowered: Column | str, mapping: Mapping[str, str] = COUNTRY_SPELLINGS) -> Column:
    """Canonical country for a lower-cased, stripped spelling; null for any other spelling."""
    c = F.col(lowered) if isinstance(lowered, str) else lowered
    return F.when(c.isNotNull(), F.try_element_at(map_literal(mapping), c))
