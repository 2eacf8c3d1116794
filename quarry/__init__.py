"""quarry: Spark-native data analysis jobs.

The package is organised as

* ``sources``   - typed readers for the raw tables and parsers for text, JSON,
                  HTML and XML payloads, plus sinks (delimited text, JSON,
                  partitioned stores, named tables);
* ``functions`` - ``Column -> Column`` helpers (dates, strings, safe maths,
                  seeded hashing) that stay inside whole-stage codegen;
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (cleaning,
                  binning, aggregation, reshaping, windows, joins, sampling,
                  time series, matrices, chart statistics, features, models);
* ``plans``     - the analysis jobs themselves, one function per job taking
                  ``(spark, data_dir)`` and returning a DataFrame;
* ``streaming`` - Structured Streaming and incremental-merge jobs.
"""

__version__ = "0.1.0"
