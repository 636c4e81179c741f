"""Reading the raw exports under their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shopmarts.sources.schemas import DEFAULT_FILES, RAW_SCHEMAS


def raw_path(source_dir: str | Mapping[str, str], table: str, files: Mapping[str, str] | None = None,
             fmt: str = "parquet") -> str:
    """Where a raw export lies: in the one folder of all exports, or in the folder named for its table."""
    folder = source_dir if isinstance(source_dir, str) else source_dir[table]
    return f"{folder.rstrip('/')}/{(files or DEFAULT_FILES)[table]}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str | Mapping[str, str], table: str,
             files: dict[str, str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one raw export by logical name, under its declared schema.

    ``fmt`` is a Spark source name; ``csv`` exports (header line, quoted text,
    multi-line fields) go through :func:`shopmarts.sources.csv.read_csv_export`.

    Only the columns a plan later uses are read from the file: Catalyst prunes the
    declared schema down to them and pushes filters into the scan.
    """
    path = raw_path(source_dir, table, files, fmt)
    if fmt == "csv":
        from shopmarts.sources.csv import read_csv_export
        return read_csv_export(spark, path, RAW_SCHEMAS[table])
    return spark.read.schema(RAW_SCHEMAS[table]).format(fmt).load(path)


@dataclass
class RawTables:
    """Lazy handles to the eight raw tables of one export, in one folder or in one folder per table."""

    spark: SparkSession
    source_dir: str | Mapping[str, str]
    files: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_FILES))
    fmt: str = "parquet"
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        """The table's DataFrame; one handle per table, shared by every plan built
        from this object (the file listing and schema resolution happen once)."""
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.source_dir, table, self.files, self.fmt)
        return self._frames[table]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_SCHEMAS}

    @property
    def orders(self) -> DataFrame:
        return self["orders"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def translation(self) -> DataFrame:
        return self["product_category_name_translation"]
