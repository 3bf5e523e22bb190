"""Structured Streaming jobs.

No job drops late data, and results are independent of micro-batch boundaries and restarts. State is kept in Spark's
state store. Each job writes its checkpoint and tables to one folder; restart it with the same folder to resume.
"""
