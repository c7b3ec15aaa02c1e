"""Warehouse layers and their table paths."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.table import Table

BRONZE = "bronze/sellers"
SILVER = "silver/sellers"
STAR_TABLES = ("dim_game", "dim_platform", "fct_sales")
LAYER_TABLES = (BRONZE, SILVER, *(f"gold/{name}" for name in STAR_TABLES))
# Audit and revision tables, which also accumulate files on every run.
LOG_TABLES = (
    *(
        f"audit/{name}"
        for name in ("reports", "loaded_files", "loads", "runs", "checks")
    ),
    *(f"{name}_revisions" for name in (BRONZE, SILVER, "gold/fct_sales")),
)


@dataclass(frozen=True)
class Warehouse:
    """Raw rows (bronze), cleaned rows (silver) and a star schema (gold) under one root path.

    Each access to a table opens its latest version.
    """

    spark: SparkSession
    root: str
    _view_prefixes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def table(self, name: str) -> Table:
        path = f"{self.root.rstrip('/')}/{name}"
        return Table(self.spark, path, on_commit=partial(self._update_views, name))

    @property
    def bronze(self) -> Table:
        return self.table(BRONZE)

    @property
    def silver(self) -> Table:
        return self.table(SILVER)

    @property
    def dim_game(self) -> Table:
        return self.table("gold/dim_game")

    @property
    def dim_platform(self) -> Table:
        return self.table("gold/dim_platform")

    @property
    def fct_sales(self) -> Table:
        return self.table("gold/fct_sales")

    @property
    def report_audit(self) -> Table:
        """Row count from each report's latest extraction, with the reason if it was empty."""
        return self.table("audit/reports")

    @property
    def loaded_files(self) -> Table:
        """Modification time and size of each report file as of its last incremental load."""
        return self.table("audit/loaded_files")

    @property
    def load_audit(self) -> Table:
        """Input and inserted row counts for each loaded batch."""
        return self.table("audit/loads")

    @property
    def run_audit(self) -> Table:
        """Counts of rows extracted, inserted and built by each pipeline run."""
        return self.table("audit/runs")

    @property
    def check_audit(self) -> Table:
        """Latest constraint check results for the star schema."""
        return self.table("audit/checks")

    @property
    def superseded_files(self) -> Table:
        """Files, with sizes, that the layers no longer referenced at the last maintenance run."""
        return self.table("audit/superseded_files")

    def star(self) -> dict[str, DataFrame]:
        """Read the three gold tables, keyed by name."""
        return {name: self.table(f"gold/{name}").read() for name in STAR_TABLES}

    def named(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that do not exist.

        A name can be a path such as ``audit/reports``, a view name or a star schema table name.
        """
        paths = {view_name(name): name for name in LAYER_TABLES} | {
            name: f"gold/{name}" for name in STAR_TABLES
        }
        tables = {name: self.table(paths.get(name, name)) for name in names}
        return {name: table.read() for name, table in tables.items() if table.exists}

    def reset(self) -> None:
        """Drop bronze, silver and the three gold tables, and nothing else under the root."""
        for name in reversed(LAYER_TABLES):
            self.table(name).drop()

    def register_views(self, prefix: str = "") -> None:
        """Register the layer tables as temp views, from ``bronze_sellers`` to ``gold_fct_sales``.

        Each view shows one committed version and is refreshed on every commit made through this
        instance. Call again to pick up commits from other applications. Missing tables have no
        view. Use ``prefix`` to avoid name collisions between warehouses in the same session.
        """
        self._view_prefixes.add(prefix)
        for name in LAYER_TABLES:
            self._update_views(name, self.table(name))

    def _update_views(self, name: str, table: Table) -> None:
        for prefix in self._view_prefixes if name in LAYER_TABLES else ():
            view = prefix + view_name(name)
            if table.exists:
                table.read().createOrReplaceTempView(view)
            else:
                self.spark.catalog.dropTempView(view)


def view_name(table_name: str) -> str:
    """What a table such as ``gold/dim_game`` is called in SQL."""
    return table_name.replace("/", "_")
