"""Airport turnaround punctuality and surcharge reporting on Apache Spark."""

__version__ = "0.1.0"
