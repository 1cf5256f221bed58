"""Where a run keeps its layers, model and database, under the shared work folder."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barworks.session import in_one_process, work_dir


@dataclass(frozen=True)
class Layout:
    """Folders of one run: history versions, staging, core, business, mart, model, database."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/bar-history"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def core(self) -> str:
        return f"{self.root}/core"

    @property
    def business(self) -> str:
        return f"{self.root}/business"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    def model_of(self, symbols=None) -> str:
        """The return model of the given symbols; without any, that of all, which forecasts use."""
        if symbols is None:
            return self.model
        names = "\n".join(sorted({s.strip().upper() for s in symbols}))
        return f"{self.root}/model-of-{hashlib.sha1(names.encode()).hexdigest()[:16]}"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    def jdbc_url(self, spark: SparkSession) -> str:
        """An embedded Derby database inside the run folder, which only this process sees.

        On a cluster each executor would open a database of its own, so a URL must be given there.
        """
        if not in_one_process(spark):
            raise ValueError("give the URL of a database that all executors reach")
        path = self.root[len("file:"):] if self.root.startswith("file:") else self.root
        return f"jdbc:derby:{path}/db;create=true"

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"


def layout_for(spark: SparkSession, tables_dir: str, names: list[str]) -> Layout:
    """The run folder for the given input tables of ``tables_dir``.

    It depends on the tables' location only, so a stream finds its checkpoint, a merge its stored
    history and a scoring run its model again after new files have landed.
    """
    key = "\n".join([tables_dir.rstrip("/"), *sorted(names)])
    return Layout(f"{work_dir(spark)}/runs/{hashlib.sha1(key.encode()).hexdigest()[:16]}")
