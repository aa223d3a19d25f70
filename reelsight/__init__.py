"""reelsight: video-analytics ELT on Spark.

Landed API pages and stored raw video documents go in; typed staging rows,
engagement features, trend flags, view-growth series, repaired documents and
data-quality reports come out.  Every job is a DataFrame transformation that
Spark plans and distributes; I/O sits at the edges and takes paths as
arguments.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
