"""advisorlake: Spark jobs for the data of an investment-advisory office.

The package ingests client position, cash balance, fixed-income and equity
order reports, keeps month-partitioned fact tables current by replacing whole
months, and computes monthly advisor and office figures, client profiles with
activation milestones, masked chart breakdowns and backups.

Layout:

* ``functions``  column expressions (parsing of report cells, display masks)
* ``sources``    readers for stored tables, the landing folder and workbooks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a warehouse folder
* ``streaming``  Structured Streaming versions of ingestion and the KPIs
"""

__version__ = "0.1.0"
