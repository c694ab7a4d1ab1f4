"""Normalization of names, categories and phone numbers."""

from __future__ import annotations

import re
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, upper

from tellerlake.functions import ColumnOrName, as_column

_CASES = {"lower": lower, "upper": upper}


def normalize_text(
    value: ColumnOrName,
    trim: bool = True,
    case: Literal["lower", "upper"] | None = None,
) -> Column:
    """Optionally trim spaces and convert case. Tabs, non-breaking spaces and Unicode forms are preserved."""
    text = F.trim(value) if trim else as_column(value)
    return _CASES[case](text) if case else text


def folded(value: ColumnOrName) -> Column:
    """Trim and lowercase a value for case-insensitive category comparison."""
    return normalize_text(value, case="lower")


def has_text(value: ColumnOrName) -> Column:
    """Return whether the value is non-empty after trimming spaces; null if the input is null."""
    return F.trim(value) != ""


def clean_phone(value: ColumnOrName) -> Column:
    """Remove everything except ASCII digits and plus signs; null if nothing remains."""
    return nullif(regexp_replace(value, "[^0-9+]", ""), lit(""))


def localize_phone(
    value: ColumnOrName, country_code: str = "63", trunk_prefix: str = "0"
) -> Column:
    """Replace one leading country code, including any plus sign, with the trunk prefix."""
    return regexp_replace(value, rf"^\+?{re.escape(country_code)}", trunk_prefix)
