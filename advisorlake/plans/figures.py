"""Stored monthly advisor figures that follow the loads of a warehouse.

The figures of all months are computed once. After that a refresh asks the load
log which months were replaced since, and computes only those: the facts of
other months are not read. Each refresh writes a folder of its own and then one
log entry that makes its months current, so a stopped refresh changes nothing
and the next one does its work.

Layout below the root: ``log/`` and ``figures/run=<key>/``.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisorlake.operators import kpis
from advisorlake.plans.warehouse import Warehouse
from advisorlake.schemas import FACT_DATE_COLUMNS

# ``months`` is NULL for the first run, which covers all of them.
LOG_SCHEMA = "step long, run string, months array<date>, load_keys array<string>"


class AdvisorFigures:
    """Advisor figures of one warehouse, stored under a root folder."""

    def __init__(self, warehouse: Warehouse, root: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, warehouse: Warehouse, root: str) -> "AdvisorFigures":
        """Compute and store the figures of all months at a new ``root``."""
        figures = cls(warehouse, root)
        figures._store(0, None, [row["load_key"] for row in figures._loads()])
        return figures

    def _loads(self) -> list[Row]:
        """Key and month of every finished load."""
        return self.warehouse.loads().where("load_key is not null").select("load_key", "month").collect()

    def _log(self) -> list[Row]:
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("step", "run").collect()

    def _store(self, step: int, months: list[date] | None, load_keys: list[str]) -> None:
        run = uuid.uuid4().hex
        facts = {name: self.warehouse.fact_with_month(name, months) for name in FACT_DATE_COLUMNS}
        kpis.advisor_monthly(**facts).write.parquet(f"{self.root}/figures/run={run}")
        self._record((step, run, months, load_keys))

    def _record(self, entry: tuple) -> None:
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def refresh(self) -> list[date]:
        """Compute the months that loads replaced since the last refresh, and return them."""
        log = self._log()
        known = {key for entry in log for key in entry["load_keys"]}
        new = [row for row in self._loads() if row["load_key"] not in known]
        months = sorted({row["month"] for row in new})
        if months:
            self._store(log[-1]["step"] + 1, months, [row["load_key"] for row in new])
        return months

    def table(self) -> DataFrame:
        """The current figures: of each month, those of the last run that covers it."""
        first, *later = self._log()
        newest = {month: entry["run"] for entry in later for month in entry["months"]}
        month, run = F.col("data_referencia"), F.col("run")
        current = [(run == first["run"]) & (month.isNull() | ~month.isin(list(newest)))]
        current += [(run == key) & month.isin([m for m, of in newest.items() if of == key]) for key in set(newest.values())]
        folder = f"{self.root}/figures"
        schema = T.StructType([*self.spark.read.parquet(f"{folder}/run={first['run']}").schema, T.StructField("run", T.StringType())])
        return (self.spark.read.schema(schema).option("basePath", folder)
                .parquet(*[f"{folder}/run={key}" for key in {first["run"], *newest.values()}])
                .where(reduce(or_, current)).drop("run"))
