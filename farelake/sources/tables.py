"""Storage-independent access to the input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake import schemas


class Tables:
    """A catalog of the input tables. Each table is opened lazily, on access."""

    def __init__(self, scan: Callable[[str], DataFrame]):
        self.scan = scan

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns. Use `scan` to include any extra partition columns."""
        df = self.scan(name)
        declared_cols = schemas.TABLE_SCHEMAS[name].names
        return df.drop(
            *(column for column in df.columns if column not in declared_cols)
        )

    @property
    def airport(self) -> DataFrame:
        return self.read("airport")

    @property
    def airline(self) -> DataFrame:
        return self.read("airline")

    @property
    def cabin(self) -> DataFrame:
        return self.read("cabin")

    @property
    def currency(self) -> DataFrame:
        return self.read("currency")

    @property
    def zones(self) -> DataFrame:
        return self.read("zones")

    @property
    def zone_airport(self) -> DataFrame:
        return self.read("zone_airport")

    @property
    def zone_cabin(self) -> DataFrame:
        return self.read("zone_cabin")

    @property
    def fares(self) -> DataFrame:
        return self.read("flight_availability")

    @property
    def route_pages(self) -> DataFrame:
        return self.read("route_pages")

    @property
    def searches(self) -> DataFrame:
        return self.read("searches")

    @property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @property
    def saved_files(self) -> DataFrame:
        return self.read("saved_files")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in `data_dir`, each stored as a `<table>.parquet` file or directory."""

    def scan(name: str) -> DataFrame:
        return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )

    return Tables(scan)
