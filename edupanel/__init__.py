"""edupanel: Spark DataFrame operators and jobs for statistical panels of graduates.

The package turns landed statistical extracts (an SDMX-style graduates feed, a national
register and development-indicator responses) into one harmonised
country x year x level x field panel, audits it, enriches it with indicators and derives
rates, shares, index numbers, ratios, rankings and column profiles.

Layout:

* ``functions``  column expressions and small helpers shared by every operator
* ``sources``    readers for the landed tables and files
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named queries taking ``(spark, tables_dir)`` and returning a DataFrame
* ``sinks``      writers for published tables and bundles
* ``streaming``  the continuously running feed ingestion
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
