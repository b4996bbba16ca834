"""Readers: business tables, the manifest of project roots, dataset layouts,
and the lake's file listing and Parquet footers."""
