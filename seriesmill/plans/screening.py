"""Input validation and quarantine jobs.

Each job writes valid rows to ``folder/verdict=accepted`` and invalid rows, in full and with the rejection reason,
to ``folder/verdict=quarantined``. It returns both sets as written.
"""

from pyspark.sql import DataFrame

from seriesmill import status
from seriesmill.operators.payloads import check_payloads, check_records
from seriesmill.operators.posted import read_json_documents
from seriesmill.operators.requests import validate_requests
from seriesmill.storage.files import write_with_quarantine


def screen_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Validate the series ID of each fetch request."""
    return write_with_quarantine(validate_requests(requests), status.is_ok(), folder)


def screen_envelopes(payloads: DataFrame, folder: str) -> DataFrame:
    """Validate each payload's status and envelope. Accepted payloads are written without their bodies."""
    return write_with_quarantine(check_payloads(payloads), status.is_ok(), folder)


def screen_records(payloads: DataFrame, folder: str) -> DataFrame:
    """Validate the records of each payload that has a valid envelope."""
    return write_with_quarantine(check_records(payloads), status.is_ok(), folder)


def screen_documents(requests: DataFrame, folder: str) -> DataFrame:
    """Validate posted JSON documents, partitioning the accepted ones by ``kind``."""
    posted = read_json_documents(requests.dropDuplicates(["summary_id"])).drop(
        "series_info", "observations"
    )
    return write_with_quarantine(posted, status.is_ok(), folder, partition_by=("kind",))
