"""Train and persist the lag breach model, and use it to score probes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.times import time_literal
from fleetkeeper.operators.lag_models import fit_breach_model, score_breach_risk
from fleetkeeper.sources.store import TableStore

BREACH_MODEL = "lag_breach_model"


def train(store: TableStore, features: DataFrame, until: datetime) -> None:
    """Fit and save a model on `build_breach_features` rows with labels known before ``until``."""
    training_data = features.filter(F.col("next_at") < time_literal(until))
    with store.draft() as draft:
        draft.put(BREACH_MODEL, fit_breach_model(training_data))


def score(store: TableStore, features: DataFrame) -> DataFrame:
    """Score each sample's ``risk`` with the saved model. ``breached`` is null if not yet known."""
    scored = score_breach_risk(features, store.read(BREACH_MODEL))
    return scored.select("probe_id", "host", "probed_at", "lag_s", "breached", "risk")
