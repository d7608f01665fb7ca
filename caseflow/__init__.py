"""caseflow: Spark-native cleaning, analysis and auditing of case-file uploads.

The library turns uploaded delimited files (often GBK encoded) and imported
case tables into clean, typed tables and answers the questions a case team
asks about them: ticket sales summaries, threshold and time-range analyses,
column profiles, upload audits, file reports and row censuses.

Every operation is a DataFrame transformation planned by Catalyst; sources
and sinks sit at the edges.  Layout:

* ``caseflow.functions`` - column expressions (trimming, casting, parsing)
* ``caseflow.operators`` - DataFrame -> DataFrame building blocks
* ``caseflow.sources`` / ``caseflow.sinks`` - readers and writers
* ``caseflow.plans`` - the cleaning, analysis and profiling jobs
* ``caseflow.streaming`` - incremental ingestion with Structured Streaming
* ``caseflow.jobs`` - ready-made jobs over a folder of the standard tables
"""

__version__ = "0.1.0"
