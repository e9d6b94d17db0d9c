"""Ordered text rules that label a tweet by the first ticker it mentions.

A rule matches when its pattern occurs anywhere in the text, ignoring the
case of ASCII letters and with no word boundaries, so ``"trade"`` contains
``DE``.  Rules are tried in order and the first match wins; null text and
text matching no rule get the default label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticker rules of the monthly mention report, in match order: (pattern, label).
MONTHLY_TICKER_RULES: tuple[tuple[str, str], ...] = (
    ("DE", "DE"),
    ("VEGI", "VEGI"),
    ("TSLA", "TSLA"),
    ("ILMN", "ILMN"),
    ("PFE", "PFE"),
    ("AAPL", "AAPL"),
)

# Company rules of the warehouse load, in match order: (pattern, company name).
COMPANY_RULES: tuple[tuple[str, str], ...] = (
    ("AAPL", "Apple"),
    ("TSLA", "Tesla"),
    ("MSFT", "Microsoft"),
    ("GOOGL", "Google"),
)

# Warehouse company dimension seed: (CompanyID, CompanyName, TickerSymbol).
COMPANIES: tuple[tuple[int, str, str], ...] = (
    (1, "Apple", "AAPL"),
    (2, "Tesla", "TSLA"),
    (3, "Microsoft", "MSFT"),
    (4, "Google", "GOOGL"),
)

# Tickers the collectors follow closely; hot in every slice of the data.
TRACKED_TICKERS: tuple[str, ...] = (
    "TSLA", "AAPL", "MSFT", "GOOGL", "GOOG", "AMZN", "PFE", "ILMN", "VEGI", "DE",
)

OTHER = "Other"


def contains_ignore_case(text: Column, pattern: str) -> Column:
    """True where ``pattern`` occurs in ``text``, ASCII case ignored."""
    return text.rlike("(?i)" + _quote(pattern))


def first_match(text: Column, rules: Sequence[tuple[str, str]], default: str = OTHER) -> Column:
    """Label of the first rule whose pattern occurs in ``text``, else ``default``."""
    expr = None
    for pattern, label in rules:
        cond = F.coalesce(contains_ignore_case(text, pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def company_id(company: Column) -> Column:
    """CompanyID of a company name from :data:`COMPANIES`; null for others."""
    expr = None
    for cid, name, _ in COMPANIES:
        cond = company == F.lit(name)
        expr = F.when(cond, F.lit(cid)) if expr is None else expr.when(cond, F.lit(cid))
    return expr


def ticker_key(ticker: Column) -> Column:
    """Natural key of a ticker symbol: trimmed of white space and upper-cased."""
    return F.upper(F.trim(ticker))


def _quote(pattern: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in pattern)
