"""The company's site registry from version to version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.operators.matching import apply_decisions, latest_decisions
