"""The whole star, composed lazily from the six raw feeds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame

from strata.operators.keys import DEFAULT_ROWS_PER_BUCKET
from strata.plans import gold, silver


# Attribute that holds the Silver table of each feed.
SILVER_ATTRIBUTES = {
    "crm_cust_info": "customers",
    "crm_prd_info": "products",
    "crm_sales_info": "sales",
    "erp_cust_az12": "demographics",
    "erp_loc_a101": "locations",
    "erp_px_cat_g1v2": "categories",
}


@dataclass
class Star:
    """Silver tables and the Gold star over one set of raw feeds.

    ``raw`` maps feed names to DataFrames. Every attribute is a lazy
    DataFrame built once per instance; pass materialised Silver tables as
    ``raw`` overrides to start from stored data instead.
    """

    raw: dict[str, DataFrame]
    as_of: dt.date | str | Column | None = None
    strict: bool = True
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
    silver_overrides: dict[str, DataFrame] = field(default_factory=dict)

    def _silver(self, name: str, build) -> DataFrame:
        return self.silver_overrides.get(name) or build()

    @cached_property
    def customers(self) -> DataFrame:
        return self._silver("crm_cust_info", lambda: silver.silver_customers(self.raw["crm_cust_info"], self.strict))

    @cached_property
    def products(self) -> DataFrame:
        return self._silver(
            "crm_prd_info",
            lambda: silver.silver_products(self.raw["crm_prd_info"], self.strict, rows_per_bucket=self.rows_per_bucket),
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self._silver("crm_sales_info", lambda: silver.silver_sales(self.raw["crm_sales_info"], self.strict))

    @cached_property
    def demographics(self) -> DataFrame:
        return self._silver(
            "erp_cust_az12", lambda: silver.silver_demographics(self.raw["erp_cust_az12"], self.as_of, self.strict)
        )

    @cached_property
    def locations(self) -> DataFrame:
        return self._silver("erp_loc_a101", lambda: silver.silver_locations(self.raw["erp_loc_a101"]))

    @cached_property
    def categories(self) -> DataFrame:
        return self._silver("erp_px_cat_g1v2", lambda: silver.silver_categories(self.raw["erp_px_cat_g1v2"]))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations, self.rows_per_bucket)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories, self.rows_per_bucket)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers)

    def sales_with(self, *attributes: str) -> DataFrame:
        """The sales fact with further columns of its products and customers."""
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers, attributes)

    def silver_table(self, name: str) -> DataFrame:
        return getattr(self, SILVER_ATTRIBUTES[name])

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: self.silver_table(name) for name in SILVER_ATTRIBUTES}

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish every Silver and Gold table of this star as a temporary
        view (replacing any earlier one of the same name), so they can be
        queried with SQL; returns the view names."""
        views = {f"silver_{name}": df for name, df in self.silver_tables().items()}
        views.update(
            {"dim_customers": self.dim_customers, "dim_products": self.dim_products, "fact_sales": self.fact_sales}
        )
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in views]
