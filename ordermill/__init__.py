"""ordermill: a Spark engine that turns landed order files into an audited sales warehouse.

The package reads delimited, workbook and zipped order feeds, audits every row against
declarative rules, reports per-file quality, cleans and quarantines rows, loads a star
schema incrementally with stable surrogate keys, and publishes sales marts and KPIs.
Every step is a DataFrame -> DataFrame function so that Catalyst plans the work.
"""

__all__ = ["schemas"]
