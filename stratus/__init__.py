"""stratus: weather observation, forecast and outdoor-activity analytics on Spark.

Every operator is a DataFrame -> DataFrame transformation (or a Column
expression) built on the public PySpark API, so Catalyst plans, prunes and
pushes down the whole job and it scales with the cluster.

Layout:
    functions/  Column expressions (validity, distance, calendar, parsing)
    sources/    readers and writers: tables, point payloads, grid chunks, sinks
    operators/  DataFrame operators grouped by domain
    plans/      jobs that read the stored tables under a folder and run operators
    streaming/  Structured Streaming versions of the ingest and assessment jobs
"""

__version__ = "0.1.0"
