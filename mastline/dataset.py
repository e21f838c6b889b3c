"""Input for the built-in queries: a directory of `<table>.parquet` tables or a previously loaded warehouse."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mastline.plans import entities, models
from mastline.plans.models import Model
from mastline.sources import specs
from mastline.sources.specs import Source
from mastline.sources.storage import create_literal_df
from mastline.sources.warehouse import Warehouse

ARCHIVES = "source_archives"
DIMENSION_CHANGES = "dimension_changes"
INDICATOR_UPDATES = "indicator_updates"
STATION_EDITIONS = "station_editions"


class Dataset:
    """Lazy access to the tables in a directory and the models derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._collected = Warehouse(spark, self.folder)
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the table's Parquet path in the data directory."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        if name not in self._frames:
            if self._collected.has_table(f"raw.{name}"):
                self._frames[name] = self._collected.table(f"raw.{name}")
            else:
                self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getitem__(self, relation: Source | Model) -> DataFrame:
        """Return a source's raw table, or compute a model from the raw tables without publishing it."""
        if isinstance(relation, Source):
            return self.table(relation.name)
        if relation.name not in self._frames:
            self._frames[relation.name] = relation.apply(
                *(self[dependency] for dependency in relation.inputs)
            )
        return self._frames[relation.name]

    def without_area_codes(self, mart: Model) -> DataFrame:
        """Compute a mart with null area codes, for reports that do not need them."""
        facts, municipalities, _ = mart.inputs
        return mart.apply(
            self[facts],
            self[municipalities],
            create_literal_df(self.spark, [], "cod_ibge bigint, cn int"),
        )

    def warehouse(self, sources: Iterable[Source] = specs.SOURCES) -> Warehouse:
        """Create a warehouse in the shared directory that reads this dataset's raw tables in place."""
        warehouse = Warehouse(self.spark)
        for source in sources:
            if layout := self._collected.layout(source.table):
                warehouse.publish(source.table, layout)
            else:
                warehouse.register(source.table, self.path(source.name))
        return warehouse

    @property
    def archives(self) -> DataFrame:
        """The landed ZIP files, one per row."""
        return self.table(ARCHIVES)

    @property
    def updates(self) -> DataFrame:
        """The indicator rows that were published after the raw table was loaded."""
        return self.table(INDICATOR_UPDATES)

    @cached_property
    def licences(self) -> DataFrame:
        """The staged station rows."""
        return entities.licences(self[models.STATIONS])

    @cached_property
    def editions(self) -> DataFrame:
        """The staged rows from all snapshots of the station register."""
        return models.STATIONS.apply(self.table(STATION_EDITIONS))

    @cached_property
    def cities(self) -> DataFrame:
        """One row per municipality code."""
        return entities.cities(self[models.MUNICIPALITIES])

    @cached_property
    def reports(self) -> DataFrame:
        """One row per month, municipality and carrier, with its eight indicators."""
        return entities.reports(self[specs.INDICATORS])
