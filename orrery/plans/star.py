"""The sales star built lazily from the landed sources.

``conform(sources)`` describes, as DataFrames, everything a load derives from
its inputs: the chosen dimension members, the alias map, every sale line with
its outcome, the facts of a full load (every accepted line, repeats included)
and the facts of the repeatable load (one per order, from its earliest file).
Nothing is computed until a report or a writer asks for rows, so Catalyst can
prune each report down to the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators import dimensions as dims
from orrery.operators.facts import (
    LoadOptions,
    Lookups,
    accepted_facts,
    evaluate_lines,
    first_accepted_per_order,
    rejected_lines,
)
from orrery.operators.regions import AliasMap, JoinedAliases, region_resolver
from orrery.sources.tables import Sources


@dataclass
class Conformed:
    """Dimensions and facts derived from one set of sources."""

    sources: Sources
    partial_regions: bool = True  # whether region labels may match by containment
    options: LoadOptions = LoadOptions()

    @cached_property
    def aliases(self) -> AliasMap | JoinedAliases:
        return region_resolver(self.sources.regions, self.partial_regions)

    @cached_property
    def products(self) -> DataFrame:
        """Chosen product members (no surrogate key), with the raw price text."""
        return dims.product_candidates(self.sources.products)

    @cached_property
    def customers(self) -> DataFrame:
        return dims.customer_candidates(self.sources.customers)

    @cached_property
    def regions(self) -> DataFrame:
        return dims.region_candidates(self.sources.regions)

    @cached_property
    def dates(self) -> DataFrame:
        return dims.date_candidates(self.sources.sales, self.options.date_layouts)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(
            product_ids=self.sources.products.select("product_id").distinct(),
            customer_ids=(self.sources.customers.select("customer_id").distinct() if self.options.country_regions is None
                          else self.customers.select("customer_id", "country")),
            aliases=self.aliases,
            options=self.options,
        )

    def evaluated(self, keep: tuple[str, ...] = ("arrived_at",)) -> DataFrame:
        """Every sale line with its parsed values and reject reason."""
        return evaluate_lines(self.sources.sales, self.lookups, keep=keep)

    @property
    def full_load_facts(self) -> DataFrame:
        """Every accepted line, repeats included, as a full load appends them."""
        return accepted_facts(self.evaluated(keep=()))

    @property
    def rejects(self) -> DataFrame:
        return rejected_lines(self.evaluated(keep=()))

    @property
    def facts(self) -> DataFrame:
        """One fact per order id: its accepted line from the earliest file."""
        return first_accepted_per_order(self.evaluated(keep=("arrived_at",)))

    @property
    def arrived_facts(self) -> DataFrame:
        """The facts with the time at which their file landed."""
        return first_accepted_per_order(self.evaluated(keep=("arrived_at",)), with_arrival=True)

    def dimension_rows(self, spec: dims.DimensionSpec) -> DataFrame:
        """Keyed members a load into an empty warehouse inserts."""
        source = {
            "dim_product": self.products,
            "dim_customer": self.customers,
            "dim_region": self.regions,
            "dim_date": self.dates,
        }[spec.name]
        return dims.dimension_rows(spec, source)


def with_calendar(facts: DataFrame) -> DataFrame:
    """Add ``year``, ``quarter`` and ``month`` of the order date."""
    d = F.col("order_date")
    return facts.withColumns({"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d)})
