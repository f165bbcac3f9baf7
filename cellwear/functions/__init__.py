"""SQL expression builders and executor-side array helpers."""
