"""Writers: Parquet layers, the staging layer, CSV history, JDBC tables and message topics."""
