"""I/O for raw extracts, Parquet tables, the dataset catalog and model packages."""
