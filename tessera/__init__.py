"""tessera: Spark-native analytics over text, posts, graphs, matrices and models.

Every operator is a plain function from DataFrames (or Columns) to DataFrames (or
Columns), so the whole library composes with ``DataFrame.transform`` and leaves the
physical plan to Catalyst and adaptive query execution.

Layout:

* ``sources``   readers and writers (Parquet tables, text, CSV, LIBSVM, partitioned sinks)
* ``functions`` Column-level helpers (post cleaning, hashtags, lexicon matching, parsing)
* ``operators`` DataFrame operators (relational, text, posts, graph, matrix, ML, metrics)
* ``plans``     end-to-end reports over a folder of tables, one function per report
* ``streaming`` Structured Streaming jobs (per-batch word counts, stateful post counts)
* ``jobs``      command-line entry points that read raw inputs and write outputs
"""

__version__ = "0.1.0"
