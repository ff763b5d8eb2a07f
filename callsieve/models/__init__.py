"""Fitted models. Each is saved as JSON parameters plus Parquet for any row data; none is pickled."""
