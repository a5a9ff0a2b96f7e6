"""Writers: keyed topics (Kafka or a Parquet stand-in) and keyed files."""
