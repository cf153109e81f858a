"""Command line of the five text programs: input paths first, output path last.

    spark-submit graphmat/__main__.py degrees EDGES OUTPUT
    spark-submit graphmat/__main__.py product M N OUTPUT
    spark-submit graphmat/__main__.py partition ADJACENCY STAGE OUTPUT
    spark-submit graphmat/__main__.py join EMPLOYEES DEPARTMENTS OUTPUT
    spark-submit graphmat/__main__.py means PAIRS OUTPUT

``python -m graphmat`` takes the same arguments on one machine.
Inputs are comma-separated text.  A program never overwrites its output.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    # Started as a file, as spark-submit does: only the package's own folder is on the path.
    sys.path[0] = str(Path(__file__).resolve().parent.parent)

from graphmat.plans import jobs

PROGRAMS = {
    "degrees": (jobs.degree_distribution_job, ("edges", "output")),
    "product": (jobs.sparse_matrix_product_job, ("m", "n", "output")),
    "partition": (jobs.graph_partition_job, ("adjacency", "stage", "output")),
    "join": (jobs.employee_department_join_job, ("employees", "departments", "output")),
    "means": (jobs.mean_per_key_job, ("pairs", "output")),
}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphmat", description="Graph, matrix and record programs on Spark.")
    programs = parser.add_subparsers(dest="program", required=True)
    for name, (_, paths) in PROGRAMS.items():
        one = programs.add_parser(name)
        for path in paths:
            one.add_argument(path)
    chosen = parser.parse_args(arguments)
    job, paths = PROGRAMS[chosen.program]
    job(SparkSession.builder.appName(f"graphmat {chosen.program}").getOrCreate(), *(getattr(chosen, p) for p in paths), text=True)


if __name__ == "__main__":
    main()
