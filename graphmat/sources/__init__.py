"""Readers and writers: typed Parquet tables, strict text parsers, text sinks."""

from graphmat.sources.files import read_adjacency_file, read_edge_file, read_matrix_file, read_records, text_lines
from graphmat.sources.sinks import read_stage, save_stage, write_lines, write_records
from graphmat.sources.tables import SCHEMAS, read_table
from graphmat.sources.text import (
    bad_lines,
    line_is_valid,
    read_adjacency,
    read_departments,
    read_edges,
    read_employees,
    read_matrix,
    read_pairs,
)

__all__ = [
    "SCHEMAS",
    "bad_lines",
    "line_is_valid",
    "read_adjacency_file",
    "read_edge_file",
    "read_matrix_file",
    "read_records",
    "text_lines",
    "read_adjacency",
    "read_departments",
    "read_edges",
    "read_employees",
    "read_matrix",
    "read_pairs",
    "read_stage",
    "read_table",
    "save_stage",
    "write_lines",
    "write_records",
]
