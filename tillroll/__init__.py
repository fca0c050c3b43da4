"""tillroll: a Spark-native load-and-report engine for invoice-line retail data.

Landed shop exports (CSV files and workbooks) are validated, deduplicated and
loaded idempotently into a staging table, a transaction fact table and product,
customer and country dimensions.  Six analytic views, parameterised reports,
profiling, data-quality checks and load monitoring sit on top, all expressed as
DataFrame functions so that Catalyst plans them.
"""

__version__ = "0.1.0"
