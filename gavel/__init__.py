"""Vehicle-auction data jobs on Apache Spark.

`gavel.plans` holds the jobs (ingest, decode, export, price refresh, nightly
chain) and one report function per question over a folder of tables;
`gavel.operators` holds the DataFrame operators they compose;
`gavel.functions` the native column rules; `gavel.sources` strict-schema
reads, the versioned table store and the HTML extraction UDFs; and
`gavel.streaming` the continuous versions of the incremental jobs.
"""
