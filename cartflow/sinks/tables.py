"""Stored output tables in the session catalog.

Every write of a table goes to a folder of its own, and the catalog entry moves
there once the files are complete.  A failed write leaves the old version in
place, and jobs that write the same table at once never touch each other's
files.  Older versions stay on disk until someone removes them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "shop"


def _literal(text: str) -> str:
    """``text`` as a string of SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Write and read named output tables in one catalog database.

    Each version of a table lives at ``<root>/<name>/version-<id>``, by default
    under the session's warehouse folder (``spark.sql.warehouse.dir``).
    ``made_from`` names the input of the tables; a digest of it is part of the
    folder's name, so rows and origin always change together.
    """

    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE, root: str | None = None,
                 fmt: str = "parquet", made_from: str = ""):
        self.spark = spark
        self.database = database
        self.fmt = fmt
        self.made_from = made_from
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        self.root = (root or f"{warehouse.rstrip('/')}/{database}.db").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the rows written.

        The table of the catalog is pointed at the new files in one step, so readers find the old rows or the new
        ones, and of several writers the last one wins.  Only when the columns change is it dropped and made anew.
        """
        path = f"{self.location(name)}/{self._origin()}{uuid.uuid4().hex}"
        df.write.format(self.fmt).save(path)
        written = self.spark.read.schema(df.schema).format(self.fmt).load(path)
        table = self.qualified(name)
        if self.exists(name) and self.read(name).dtypes != df.dtypes:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # its files stay
        if not self.exists(name):
            try:
                self.spark.catalog.createTable(table, path=path, source=self.fmt, schema=df.schema)
            except AnalysisException as error:  # another writer may have made it just now
                if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                    raise
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_literal(path)}")
        return written

    def _origin(self) -> str:
        """How the folder of a version made from this store's input begins."""
        return f"version-{hashlib.sha256(self.made_from.encode()).hexdigest()[:32]}-"

    def is_current(self, name: str) -> bool:
        """Whether the table is there and was made from this store's input."""
        if not self.exists(name):
            return False
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
        return any(f"/{self._origin()}" in row["data_type"] for row in details.collect())

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def list_tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database))
