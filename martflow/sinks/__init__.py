"""Writers: keyed upserts and partition replacement on Parquet tables."""
