"""Writers: versioned Parquet tables and interchange exports (JSON, CSV, protobuf)."""
