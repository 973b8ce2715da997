"""Where jobs keep the tables they write.

Every job writes into its own database so that runs never collide. The
database lives under the shared folder that the cluster names in
``spark.checkpoint.dir``; without one, under the session's warehouse
directory. Both are settings of the session, never a machine-local folder
chosen here.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def _safe(name: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


@dataclass(frozen=True)
class Database:
    """A catalog database with its own location."""

    name: str
    location: str

    def table(self, name: str) -> str:
        """Fully qualified name of a relation in this database."""
        return f"`{self.name}`.`{name}`"


def new_database(spark: SparkSession, prefix: str, root: str | None = None) -> Database:
    """Create a fresh database ``<prefix>_<random>`` under ``root``."""
    base = (root or shared_root(spark)).rstrip("/")
    name = f"{_safe(prefix)}_{uuid.uuid4().hex[:10]}"
    location = f"{base}/strata_db/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return Database(name, location)


def checkpoint_location(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh folder for a streaming query's checkpoint."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/strata_streams/{_safe(label)}_{uuid.uuid4().hex[:10]}"
