"""A folder of named, fitted MLlib stages with an append-only manifest.

Layout below the store root::

    stages/<name>/<version>/   one saved stage per name and version
    manifest/<key>/            one small JSON entry per save: name, class, version, input, extras
    published/<key>/           one entry per publication: a model, a scaler and a threshold that belong together

The newest manifest entry of a name is its current version, so saving under an
existing name replaces the stage for every reader without deleting the old files.
Every entry names the input that the stage was fitted on; a store opened for an
input sees only stages of that input, so models of older data are never mistaken for its own.
Stages are written with MLlib's own writers and read back with the matching
reader, so a reload gives exactly the same scores.
"""

from __future__ import annotations

import importlib

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rarefind.session import new_run_id
from rarefind.sources import sinks

SCALER = "scaler"


class ModelStore:
    def __init__(self, spark: SparkSession, root: str, stamp: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stamp = stamp

    # manifest ----------------------------------------------------------------------------
    def _current(self) -> dict:
        current = {}
        for entry in sinks.read_entries(self.spark, f"{self.root}/manifest"):
            if entry.get("input") == self.stamp:
                current[entry["name"]] = entry
        return current

    def names(self) -> list[str]:
        """Stored model names in name order (the scaler is not a model)."""
        return sorted(n for n in self._current() if n != SCALER)

    def has(self, name: str) -> bool:
        return name in self._current()

    def info(self, name: str) -> dict:
        entry = dict(self._current().get(name, {}))
        for k in ("_key", "name", "class", "version", "path", "input"):
            entry.pop(k, None)
        return entry

    # stages ------------------------------------------------------------------------------
    def entry(self, name: str) -> dict:
        """The manifest entry of the current version: its ``path`` never changes, so the entry names one fitted stage for good."""
        entry = self._current().get(name)
        if entry is None:
            raise KeyError(f"no stored stage named {name!r} in {self.root}")
        return entry

    def path(self, name: str) -> str:
        return self.entry(name)["path"]

    def save(self, name: str, stage, **extra) -> str:
        """Store a new version of ``name``; it becomes the current one. Returns its path."""
        version = new_run_id()
        path = f"{self.root}/stages/{name}/{version}"
        stage.write().save(path)
        cls = type(stage)
        sinks.append_entry(
            self.spark,
            f"{self.root}/manifest",
            {
                "name": name,
                "class": f"{cls.__module__}.{cls.__name__}",
                "version": version,
                "path": path,
                "input": self.stamp,
                **extra,
            },
        )
        return path

    @staticmethod
    def load_entry(entry: dict):
        """The stage that a manifest entry names."""
        module, _, cls = entry["class"].rpartition(".")
        return getattr(importlib.import_module(module), cls).load(entry["path"])

    def load(self, name: str):
        return self.load_entry(self.entry(name))

    def save_scaler(self, fitted: PipelineModel, **extra) -> str:
        return self.save(SCALER, fitted, **extra)

    def load_scaler(self) -> PipelineModel:
        return self.load(SCALER)

    # publications ------------------------------------------------------------------------
    def publish(self, name: str, threshold: float, **extra) -> dict:
        """Publish the current version of ``name`` with the current scaler and ``threshold``, in one entry."""
        record = {
            "model": name,
            "threshold": threshold,
            "input": self.stamp,
            "model_stage": self.entry(name),
            "scaler_stage": self.entry(SCALER),
            **extra,
        }
        sinks.append_entry(self.spark, f"{self.root}/published", record)
        return record

    def published(self) -> dict | None:
        """The newest publication for this input."""
        found = [e for e in sinks.read_entries(self.spark, f"{self.root}/published") if e.get("input") == self.stamp]
        return found[-1] if found else None
