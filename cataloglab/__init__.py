"""cataloglab: Spark jobs for a title catalog.

The library turns raw listing files into checked title and episode tables,
answers count, ranking and per-year reports over them, cleans and encodes
episode features, profiles the age label, and trains, saves and scores a
multilayer regressor on those features. Every step is a DataFrame
transformation that Spark plans, partitions and shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
