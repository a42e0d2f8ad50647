"""cairn: warehouse-style ELT and analytics on plain Parquet with PySpark.

Subpackages:

* ``sources``    reading source tables, the stored-table layout, file helpers
* ``functions``  column rules (appointment labels, CSV line parsing)
* ``operators``  reusable DataFrame operators (size-checked joins, multiset
                 change algebra, upsert, row caps, running aggregates)
* ``streaming``  change streams consumed exactly once, file ingestion
* ``plans``      the retail, store-sales and appointment pipelines and reports
"""

__version__ = "0.1.0"
