"""Text models for generating summaries: the interface, a hosted model client, and offline stubs."""
