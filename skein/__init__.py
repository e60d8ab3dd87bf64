"""skein: Spark-native jobs for machine-learning data work on tables.

The package is organised by layer:

* ``skein.sources``   - readers and writers with explicit schemas;
* ``skein.functions`` - column-expression builders (vectors, geometry, text, draws);
* ``skein.operators`` - DataFrame -> DataFrame operators and ``pyspark.ml`` stages;
* ``skein.plans``     - end-to-end jobs over a folder of tables, one per named query;
* ``skein.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
