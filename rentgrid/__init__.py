"""rentgrid: rental-listing ELT on Spark.

Stored search-response pages or flat extracts become typed raw rows, cleaned
staging rows, a star schema (four dimensions and a snapshot fact) and rent
marts.  Every step is a DataFrame transformation built from Spark built-ins,
so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
