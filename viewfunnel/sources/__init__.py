"""Readers for tenant sources: Parquet exports, JDBC databases, manifests."""
