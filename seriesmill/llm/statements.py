"""DuckDB statements of what the exactly specified corpus queries return, over views named like the tables."""

from importlib.resources import files

_FOLDER = files(__package__) / "sql"

# The query has ``spans`` after these columns.
BENCHMARK_CONTAMINATION = (_FOLDER / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
FILTER_INTERACTIONS = (_FOLDER / "filter_interactions.sql").read_text(encoding="utf-8")
NEAR_DUPLICATE_DOCUMENTS = (_FOLDER / "near_duplicate_documents.sql").read_text(
    encoding="utf-8"
)
REPEATED_LINES = (_FOLDER / "repeated_lines.sql").read_text(encoding="utf-8")
