"""Export documents and summaries as Parquet and JSON Lines."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from seriesmill.operators.documents import with_finite_values
from seriesmill.operators.summaries import last_call_summaries
from seriesmill.storage.files import FILE_FORMATS, write_records


def write_series_documents(
    documents: DataFrame, folder: str, file_formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Write one nested record per document to ``folder/FORMAT`` and read them back, tagged with ``file_format``."""
    return _publish(with_finite_values(documents), folder, file_formats)


def write_summaries(
    requests: DataFrame,
    calls: DataFrame,
    folder: str,
    file_formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Write the summary from each request's latest model call to ``folder/FORMAT`` and read the records back."""
    summaries = last_call_summaries(
        requests.select("summary_id").distinct(), calls, "summary_id"
    )
    return _publish(summaries, folder, file_formats)


def _publish(df: DataFrame, folder: str, file_formats: Sequence[str]) -> DataFrame:
    """Write each format from the previous format's output, so ``df`` is computed only once."""
    outputs = []
    for file_format in file_formats:
        df = write_records(df, f"{folder}/{file_format}", file_format)
        outputs.append(df.select(lit(file_format).alias("file_format"), "*"))
    return reduce(DataFrame.union, outputs)
