"""The warehouse as a bundle of frames built from the six sources."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import model
from mercato.sources.tables import Sources, load_sources


class Warehouse:
    """Facts (complete rows, no running ids) and dimensions for analytics.

    Analytics never need the running ids, so they read the complete fact rows
    directly and skip numbering.  Built from sources, the sales fact is
    materialized on first use (written once into the checkpoint folder)
    because analytics read it in several branches, one per metric grain,
    and would otherwise rebuild the six-source joins in each.  The payments
    fact feeds a single branch (installments) and stays lazy, as does the order
    dimension.  Customers and products are written before they are looked up:
    adaptive execution can split the rows of a frequent buyer or a best seller
    between tasks only if both sides of the join are plain rows.
    """

    def __init__(self, src: Sources | None = None, tables: dict[str, DataFrame] | None = None):
        self.sources = src
        self._tables = dict(tables or {})
        self._conformed = model.conform(src) if src is not None else None

    @cached_property
    def sales(self) -> DataFrame:
        if "fato_sales" in self._tables:
            return self._tables["fato_sales"].drop("sales_id")
        return model.materialize(model.sales_clean(self.sources, self._conformed))

    @cached_property
    def payments(self) -> DataFrame:
        if "fato_payments" in self._tables:
            return self._tables["fato_payments"].drop("payments_id")
        return model.payments_clean(self.sources, self._conformed)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._tables.get("dim_customers") or model.materialize(model.dim_customers(self.sources))

    @cached_property
    def dim_orders(self) -> DataFrame:
        return self._tables.get("dim_orders") or model.dim_orders(self.sources)

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._tables.get("dim_products") or model.materialize(model.dim_products(self.sources))

    @classmethod
    def from_sources(cls, src: Sources) -> "Warehouse":
        return cls(src)

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Warehouse":
        return cls(load_sources(spark, base))

    @classmethod
    def from_tables(cls, spark: SparkSession, names: dict[str, str]) -> "Warehouse":
        """A warehouse over written tables (``names`` maps each table to its catalog name)."""
        return cls(tables={table: spark.table(name) for table, name in names.items()})
