"""Rule configuration for the shop load.

Everything a data team may want to tune lives in one frozen dataclass that is
passed to the plans as an argument.  The defaults are the rules the nightly
load applies: which columns are upper-, title-, lower-case or capitalised,
which columns must be present, how country spellings map to a canonical name,
the flat discount, and the price-tier bounds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Text that a delimited export uses for "no value".  A field equal to one of
# these (exactly, before stripping, case-sensitive) is read as missing.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Lower-cased, stripped country spellings and the canonical country they mean.
# Any other spelling maps to null and the customer is kept.
COUNTRY_SPELLINGS: Mapping[str, str] = MappingProxyType(
    {
        "uk": "UK",
        "united kingdom": "UK",
        "united states": "USA",
        "usa": "USA",
        "u.s.a": "USA",
        "de": "Germany",
        "germany": "Germany",
        "india": "India",
        "in": "India",
    }
)

# Reject reasons, as they appear in the reject log.
DUPLICATE_ORDER = "duplicate order_id"
MISSING_PREFIX = " Missing values in : "
UNKNOWN_CUSTOMER = "customer_id not present in the customer table"
BAD_QUANTITY = "quantity is invalid"
NEGATIVE_QUANTITY = "Quantity less than Zero"
BAD_AMOUNT = "amount is invalid"
BAD_DATE = "invalid date"
BAD_CURRENCY = "invalid currency"
UNKNOWN_PRODUCT = "invalid product_id"


@dataclass(frozen=True)
class ShopConfig:
    """Tunable rules of the load.  The defaults are the production rules."""

    upper_columns: frozenset[str] = frozenset({"order_id", "customer_id", "product_id", "currency", "return_id"})
    title_columns: frozenset[str] = frozenset({"product_name", "category", "name", "city"})
    lower_columns: frozenset[str] = frozenset({"email", "event", "country"})
    capitalize_columns: frozenset[str] = frozenset({"reason"})
    # Columns that must be present, per source, in the order they are reported.
    required_columns: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: MappingProxyType(
            {
                "orders": ("order_id", "product_id", "order_date"),
                "products": ("product_id",),
                "customers": ("customer_id",),
                "returns": ("order_id",),
            }
        )
    )
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    country_spellings: Mapping[str, str] = COUNTRY_SPELLINGS
    discount_pct: int = 10
    low_tier_below: float = 10.0
    high_tier_from: float = 100.0
    # Reporting date for recency features; None means today.
    as_of: dt.date | None = None

    def as_of_date(self) -> dt.date:
        return self.as_of or dt.date.today()

    def with_as_of(self, as_of: dt.date | str | None) -> "ShopConfig":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return ShopConfig(
            upper_columns=self.upper_columns,
            title_columns=self.title_columns,
            lower_columns=self.lower_columns,
            capitalize_columns=self.capitalize_columns,
            required_columns=self.required_columns,
            missing_tokens=self.missing_tokens,
            country_spellings=self.country_spellings,
            discount_pct=self.discount_pct,
            low_tier_below=self.low_tier_below,
            high_tier_from=self.high_tier_from,
            as_of=as_of,
        )


DEFAULT_CONFIG = ShopConfig()

# The nightly load's reporting date used by the packaged jobs.
REPORT_AS_OF = dt.date(2026, 7, 1)
# The month end from which the packaged model looks 90 days ahead; what happened then is known by the reporting date.
MODEL_AS_OF = dt.date(2026, 3, 31)
