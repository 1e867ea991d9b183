"""tessera: batch analytics jobs written as Spark DataFrame operators.

The package is organised as
  functions/  column expressions shared by operators (tokenizers, log stamps, wiki links)
  operators/  DataFrame -> DataFrame operators (relational, text, graph, linalg, ...)
  sources/    readers and writers for tables, text folders and Hadoop key/value files
  plans/      end-to-end jobs that read named tables from a folder and return a DataFrame
  streaming/  Structured Streaming jobs and batch-merge (upsert) jobs
"""

__version__ = "0.1.0"
