"""tessera: relational business analytics as Spark DataFrame jobs.

The library covers two domains, a retail bank (holders, accounts, exchange
rates, ledger, audit log, transfer and payroll requests) and a staff register
(departments, employees, projects, assignments).  Every job is a function from
DataFrames (or a folder of Parquet tables) to a DataFrame; parsing, planning and
storage are left to Spark.

Packages:

* ``tessera.sources``   - declared table schemas, readers, versioned writers.
* ``tessera.functions`` - column expressions (text, money, dates, JSON, rates).
* ``tessera.operators`` - reusable relational building blocks (null-aware
  anti joins, key patches, global rank, rule checks, ordered settlement fold).
* ``tessera.plans``     - the named jobs: staff queries, reports, bulk changes,
  data-quality checks, bank reports, ledger settlement and payroll.
* ``tessera.streaming`` - Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
