"""biblioforge: scholarly-publication metadata analytics on Apache Spark.

The library ingests paged JSON harvests of work records, cleans and
deduplicates them by DOI, loads an insert-only works table, and builds
publication, author, citation, collaboration, topic and data-quality marts.
Every operator is a function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
