"""End-to-end batch jobs that chain operators and write the results to an output folder."""
