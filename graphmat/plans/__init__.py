"""Whole jobs (``jobs``) and one function per named query (``queries``)."""
