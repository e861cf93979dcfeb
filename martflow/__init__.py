"""martflow: real-time shop analytics on Apache Spark.

The library turns raw app logs and database change entries into the tables a
shop dashboard reads: daily active devices, masked orders, coupon-abuse alerts
and a searchable sale-detail table, plus the dashboard's read queries over
them.  Every job is a DataFrame transformation that runs the same way as a
batch job over stored input and as a Structured Streaming query.

Layout:

* ``functions``  - column expressions (time slicing, masking, ages, tokens).
* ``sources``    - table readers and stream readers.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - the named jobs, each ``(spark, base_dir, ...) -> DataFrame``;
  ``plans.reads`` holds the dashboard's one-day reads and the sale search index.
* ``sinks``      - keyed upserts, versioned appends and partition replacement on Parquet.
* ``streaming``  - continuous pipelines with checkpoints.
"""

__version__ = "0.1.0"
