"""Table schema definitions and lazily created collections of DataFrames."""

import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A table's storage name, columns with their SQL types, and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def time_columns(self) -> list[str]:
        return [
            name
            for name, data_type in self.columns.items()
            if data_type == "timestamp_ntz"
        ]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the file or directory `<data_dir>/<name>.parquet` without schema inference."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


def memoize(factory: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe wrapper that calls `factory` on first use and reuses its result."""
    lock = threading.Lock()
    cached_factory = cache(factory)

    def wrapper() -> DataFrame:
        with lock:
            return cached_factory()

    return wrapper


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each created on first access and memoized."""

    def __init__(self, factories: Mapping[str, Callable[[], DataFrame]]):
        self._makers = {name: memoize(factory) for name, factory in factories.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._makers[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._makers

    def __iter__(self) -> Iterator[str]:
        return iter(self._makers)

    def __len__(self) -> int:
        return len(self._makers)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
