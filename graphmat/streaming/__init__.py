"""Structured Streaming jobs: incremental degrees, means, hourly counts, joins,
matrix products and text ingest.

Every job reads a stream, keeps its progress (source offsets and any operator
state) in a checkpoint folder, and publishes results so that a restart after a
stop neither loses nor repeats a micro-batch.  Results are published in one of
these ways:

* Spark's file sink, which is exactly-once by its own metadata log, where the
  output is a plain append (the employee join);
* Spark's streaming aggregation state for running per-key values, whose update-mode
  output is merged per batch into a table keyed by id (the upserted degrees, see
  :class:`.versioned.KeyedTable`) or appended to a change log read as the newest row
  per key (running means, hourly windows, see :class:`.versioned.ChangeLog`);
* ``foreachBatch`` writing one version per batch id (see :mod:`.versioned`),
  where a batch must merge old and new values (the degree distribution, the
  matrix product).  A replayed batch rewrites the same version
  from the same predecessor, so its effect counts once.

Each ``start_*`` function returns the running :class:`StreamingQuery`; the
trigger defaults to ``availableNow`` (process what is there, then stop).
"""

from graphmat.streaming.degrees import start_out_degree_upsert, start_out_degrees
from graphmat.streaming.hourly import start_hourly_counts
from graphmat.streaming.ingest import start_edge_ingest
from graphmat.streaming.joins import start_employee_join, start_matrix_product
from graphmat.streaming.means import start_key_means
from graphmat.streaming.versioned import VersionedTable, read_stream_table

__all__ = [
    "VersionedTable",
    "read_stream_table",
    "start_edge_ingest",
    "start_employee_join",
    "start_hourly_counts",
    "start_key_means",
    "start_matrix_product",
    "start_out_degree_upsert",
    "start_out_degrees",
]
