"""graphmat: batch and streaming analytics on graphs, sparse matrices and keyed
records, written as composable Spark DataFrame functions.

Sub-packages:

* ``sources``   -- typed table readers, strict text-line parsers, text and stage sinks
* ``functions`` -- column expressions shared by the parsers (field validation)
* ``operators`` -- DataFrame -> DataFrame operators (degrees, joins, matrix
  products, nearest-seed partitioning, traversals, sketches)
* ``plans``     -- whole jobs (path in, text out) and one function per named query
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
