"""airlens: air-pollution exposure analytics on Apache Spark.

Loads monitoring-station readings, hospital visits and census files, builds
daily interpolated pollution surfaces over a planar grid, attaches the
same-day exposure to every geocoded visit and fits admission models, all as
DataFrame, Structured Streaming and Arrow-batched pandas jobs.
"""

__version__ = "0.1.0"
