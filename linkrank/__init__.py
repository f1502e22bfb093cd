"""linkrank: link-based page ranking on Spark DataFrames.

The library reads link graphs (tab-separated adjacency lines, or page and
link tables), runs a fixed number of damped rank-propagation steps as
DataFrame joins and aggregations, saves and resumes intermediate states as
text, and writes ordered reports of the pages whose rank stands out.

Modules:

* ``linkrank.functions`` - column expressions for the line formats.
* ``linkrank.sources`` - readers and writers for tables and text part files.
* ``linkrank.operators`` - DataFrame-to-DataFrame building blocks
  (adjacency parsing, graph preparation, rank steps, reports, sketches).
* ``linkrank.plans`` - complete jobs over named tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``linkrank.streaming`` - Structured Streaming jobs for delta lines and
  link rows that arrive over time.
"""

from linkrank.params import RankParams

__all__ = ["RankParams"]
