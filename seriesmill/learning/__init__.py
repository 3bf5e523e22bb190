"""Models trained on stored data to impute or validate the information in series summaries."""
