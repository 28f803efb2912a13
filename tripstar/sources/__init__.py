"""Readers of the warehouse's inputs: the given Parquet tables and raw trip CSV lines."""
