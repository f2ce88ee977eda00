"""Table readers, raw-file parsers and Parquet stores."""
