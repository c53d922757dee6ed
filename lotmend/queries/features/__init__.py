"""Queries on the names and display order of catalogue features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables
