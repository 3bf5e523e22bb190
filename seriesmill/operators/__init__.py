"""DataFrame transformations for fetching, cleaning and summarizing series.

Inputs may contain duplicate rows from redelivery; these don't affect an operator's result unless documented.
"""
