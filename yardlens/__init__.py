"""yardlens: inventory and point-of-sale analytics for a used-parts yard, on Spark.

The package turns three raw extracts (the part catalogue, receipt lines and
vehicle stays) into daily sales, repaired yard stays, day-by-vehicle-type
presence features, basket and pair-affinity reports, and cross-validated
regression models, all as DataFrame and MLlib jobs.

Layout:

- ``sources``: declared schemas, table readers, CSV/JSON/JDBC sources and sinks.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: named jobs that read the tables from a folder and compose operators.
- ``streaming``: Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
