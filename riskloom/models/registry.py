"""File-based model registry, with an entry per registered ensemble and a pointer to the deployed one."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from riskloom.sources.files import exists, read_json, load_or_run_stage, write_json
