"""tillroll: retail purchase-log analytics on Apache Spark.

Reads raw tab-separated purchase logs, typed purchase tables and store revenue handover files, and computes
the average purchase per hour of day, hourly price statistics, intraday price curves, revenue per store and
the top-earning stores. Results are lazy DataFrames built from Spark's own expressions; jobs write ordered
text reports, CSV and Parquet, and streaming jobs keep the results current as log files arrive.

Subpackages:

* ``functions``: column expressions (store key, hour keys, clock times, report formats);
* ``sources``: raw log lines, handover files and the enriched CSV;
* ``operators``: aggregations, rankings, validation and previews over DataFrames;
* ``sinks``: ordered and sharded text output and exactly-once ledger tables;
* ``plans``: end-to-end batch jobs and one entry point per query over a folder of tables;
* ``streaming``: Structured Streaming jobs over a landing folder of log files.
"""

__version__ = "0.1.0"
