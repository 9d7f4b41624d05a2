"""Warehouse directory layout."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rosterlake.plans.silver_tables import SilverTables
from rosterlake.plans.stored_mart import StoredMart
from rosterlake.quality.checks import Layers
from rosterlake.settings import Settings
from rosterlake.sources.store import Store


class Warehouse:
    """A directory containing the Bronze, Silver and Gold layers and the data quality results.

    Each Silver commit records its source Bronze version, and each Gold commit records its Silver
    version and settings. Committing Gold therefore publishes a consistent snapshot of all layers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def bronze(self, version: int | None = None) -> Store:
        """Return the Bronze store, which holds raw rows as delivered."""
        return Store(self.spark, f"{self.folder}/bronze", version)

    def silver(self, version: int | None = None) -> SilverTables:
        """Return the Silver tables, which are cleaned and deduplicated by key."""
        return SilverTables(Store(self.spark, f"{self.folder}/silver", version))

    def gold(self, version: int | None = None) -> Store:
        """Return the Gold store, which holds the star schema."""
        return Store(self.spark, f"{self.folder}/gold", version)

    def precomputed_views(self) -> Store:
        """Return the store for optionally materialized reporting views."""
        return Store(self.spark, f"{self.folder}/views")

    def extracts(self) -> Store:
        """Return the store for dashboard extracts."""
        return Store(self.spark, f"{self.folder}/extracts")

    def findings(self) -> Store:
        """Return the store for validation reports and quarantined rows."""
        return Store(self.spark, f"{self.folder}/findings")

    def mart(self, version: int | None = None) -> StoredMart:
        """Return a mart over the given Gold version, defaulting to the latest published one."""
        return StoredMart(self._published_gold(version))

    def published_layers(self) -> Layers:
        """Return the published Gold tables with their upstream Silver and Bronze versions."""
        gold = self._published_gold()
        silver = self.silver(gold.notes["silver_version"])
        bronze = self.bronze(silver.store.notes["bronze_version"])
        settings = Settings.from_dict(gold.notes["settings"])
        return Layers(
            lambda feed: bronze.read(feed.name), silver.read, gold.read, settings
        )

    def unused_folders(self, keep_last: int) -> list[str]:
        """List Silver and Gold folders not needed by the latest `keep_last` published versions.

        Does not delete anything. Call only while no load is running, since its uncommitted
        output would also be listed.
        """
        if keep_last < 1:
            raise ValueError("keep at least the published version")
        latest = self._published_gold()
        oldest = self.gold(max(latest.version - keep_last + 1, 1))
        return [
            *self.silver().store.unused_folders(
                since_version=oldest.notes["silver_version"]
            ),
            *latest.unused_folders(since_version=oldest.version),
        ]

    def _published_gold(self, version: int | None = None) -> Store:
        gold = self.gold(version)
        if not gold.version:
            raise LookupError(f"nothing has been published in {self.folder}")
        return gold
