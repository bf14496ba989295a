"""ledgerline: Spark jobs for portfolio valuation, divisional finance, org trees and issue-tracker ETL.

Every job is a lazy DataFrame plan built from Spark's own expressions, so Catalyst prunes columns,
pushes filters into the Parquet scans and picks join strategies at run time.
"""

__version__ = "0.1.0"
