"""Embed small collections of settings in the query plan as literals to avoid a join."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a Python list or dict to a single typed literal that Catalyst constant-folds."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def explode_values(values: Iterable, data_type: str) -> Column:
    """Explode each input row into one row per element of ``values``."""
    return F.explode(typed_literal(list(values), f"array<{data_type}>"))


def explode_records(records: Iterable[Mapping], fields: str) -> Column:
    """Explode each input row into one row per record, adding the DDL ``fields`` as columns."""
    return F.inline(typed_literal(list(records), f"array<struct<{fields}>>"))


def map_lookup(key: Column, mapping: Mapping[str, object], data_type: str) -> Column:
    """Look up a string ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(dict(mapping), f"map<string, {data_type}>"), key
    )
