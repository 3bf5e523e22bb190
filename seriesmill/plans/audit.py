"""Audit job that reconciles saved documents against stored observations and quarantines mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmill.operators.observations import points
from seriesmill.operators.reconciling import DISAGREES, reconcile_documents
from seriesmill.skew.joins import narrowed
from seriesmill.storage.files import write_records


def audit_documents(
    documents: DataFrame, history: DataFrame, folder: str, tolerance: float = 0.01
) -> DataFrame:
    """Write one reconciliation result per document to ``verdicts`` and return the results.

    Mismatched documents are also written in full to ``quarantine`` with their ``factor`` and ``disagreements``:
    the position, date, stated value and stored value of every entry that differs by more than ``tolerance``.
    """
    stored_points = points(narrowed(history, documents.select("series_id").distinct()))
    results = write_records(
        reconcile_documents(documents, stored_points, tolerance), f"{folder}/verdicts"
    )
    mismatches = results.where(col("status") == DISAGREES).select(
        "document_id", "factor", "disagreements"
    )
    quarantined_documents = narrowed(documents, mismatches.select("document_id")).join(
        mismatches, "document_id"
    )
    write_records(quarantined_documents, f"{folder}/quarantine")
    return results
