"""Versions of demand models, and requests scored by the version that each is addressed to.

A version is a kind of model and the last day of sales it may have learned
from.  It is trained when first asked for and saved, so every later request,
batch and restart uses the same one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.operators import models as M
from rxdemand.operators import requests as RQ

VERSION = ["model_name", "trained_through"]
TRAINED = ["linear_regression", "random_forest"]
Version = tuple[str, dt.date]


class ModelRegistry:
    """Model versions in a shared folder, trained on history-free features of ``sales``."""

    def __init__(self, sales: DataFrame, folder: str):
        self._sales, self._folder = sales, folder
        self._versions: dict[Version, PipelineModel | None] = {}

    def versions(self, wanted: Iterable[Version]) -> dict[Version, PipelineModel]:
        """The models of these versions; one that no sales could train is left out.

        Versions that are not saved yet are trained side by side, from features
        that are computed once for all of them.
        """
        wanted = list(wanted)
        missing = [v for v in wanted if v not in self._versions and not self._load(*v)]
        if missing:
            sales = self._sales.where(F.col("Date") <= max(day for _, day in missing))
            rows = M.canonical(RQ.sales_serving_features(sales, "Date")).persist()
            try:
                rows.count()
                with ThreadPoolExecutor(M.FITS_AT_ONCE) as pool:
                    self._versions.update(zip(missing, pool.map(lambda v: self._train(*v, rows), missing)))
            finally:
                rows.unpersist()
        return {v: model for v in wanted if (model := self._versions[v]) is not None}

    def _path(self, name: str, trained_through: dt.date) -> str:
        return f"{self._folder}/{name}/{trained_through}"

    def _load(self, name: str, trained_through: dt.date) -> bool:
        try:
            self._versions[name, trained_through] = M.load_newest(self._sales.sparkSession, self._path(name, trained_through))[0]
        except AnalysisException:  # nothing is saved there
            return False
        return True

    def _train(self, name: str, trained_through: dt.date, rows: DataFrame) -> PipelineModel | None:
        """Train and save the model of this kind that knows the sales up to this day; None if there are none."""
        known = rows.where(F.col("Date") <= trained_through)
        if known.isEmpty():
            return None
        model = M.model_pipeline(name, RQ.SERVING_FEATURES, []).fit(known)
        M.save_model(self._sales.sparkSession, model, self._path(name, trained_through), name, None, RQ.SERVING_FEATURES)
        return model


def model_versions(routes: DataFrame) -> DataFrame:
    """(request_id, model_name, trained_through) of the requests that are addressed to a trained model."""
    name = F.lower(F.trim("model_name"))
    known = routes.where(name.isin(TRAINED) & F.col("trained_through").isNotNull())
    return known.select("request_id", name.alias("model_name"), "trained_through")


def addressed(requests: DataFrame, routes: DataFrame, as_of: dt.date) -> DataFrame:
    """Normalised point requests with the model version that ``routes`` names for each."""
    return RQ.normalize(requests.join(model_versions(routes), "request_id", "left"), as_of, ("request_id", *VERSION, *RQ.STATED_FIELDS))
