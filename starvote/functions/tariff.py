"""Vote tariffs: the price of one vote by edition year and voting mode.

A tariff is a list of rules checked in order; the first rule whose year test
and mode list match sets the price, and anything unmatched (another year, an
unknown or null mode) costs the default.  Prices are exact decimals, never
doubles, and the whole tariff compiles to one ``CASE WHEN`` column, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class TariffRule:
    modes: tuple[str, ...]
    price: Decimal
    year: int | None = None          # exactly this year
    up_to: int | None = None         # this year or earlier
    after: int | None = None         # later than this year

    def year_test(self, year: Column) -> Column:
        tests = []
        if self.year is not None:
            tests.append(year == F.lit(self.year))
        if self.up_to is not None:
            tests.append(year <= F.lit(self.up_to))
        if self.after is not None:
            tests.append(year > F.lit(self.after))
        out = F.lit(True)
        for test in tests:
            out = out & test
        return out


@dataclass(frozen=True)
class Tariff:
    rules: tuple[TariffRule, ...]
    default: Decimal = Decimal("0.00")

    def price(self, year: Column, mode: Column) -> Column:
        """Price of one vote cast in ``year`` by ``mode``, as decimal(10,2)."""
        expr = None
        for rule in self.rules:
            cond = rule.year_test(year) & mode.isin(*rule.modes)
            value = F.lit(rule.price).cast(PRICE_TYPE)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        default = F.lit(self.default).cast(PRICE_TYPE)
        return default if expr is None else expr.otherwise(default)


SOCIAL = ("Facebook", "Instagram")
DIRECT = ("Web", "Phone")

# Prices by exact edition: 2021 and 2023 are charged, every other year is free.
EXACT_YEAR_TARIFF = Tariff(rules=(
    TariffRule(SOCIAL, Decimal("0.20"), year=2021),
    TariffRule(DIRECT, Decimal("0.50"), year=2021),
    TariffRule(SOCIAL, Decimal("0.50"), year=2023),
    TariffRule(DIRECT, Decimal("1.00"), year=2023),
))

# Prices by period: editions up to 2021 pay the old rate, later ones the new.
THRESHOLD_TARIFF = Tariff(rules=(
    TariffRule(SOCIAL, Decimal("0.20"), up_to=2021),
    TariffRule(DIRECT, Decimal("0.50"), up_to=2021),
    TariffRule(SOCIAL, Decimal("0.50"), after=2021),
    TariffRule(DIRECT, Decimal("1.00"), after=2021),
))
