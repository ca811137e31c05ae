"""perilstack: an insurance reporting warehouse built on Spark DataFrames.

The package turns raw policy, premium and claim feeds into a tested star
schema and reports.  It is layered:

* ``functions`` builds ``Column`` expressions (text cleaning, date parsing,
  money, keys, rounding) so that every rule runs inside the JVM;
* ``operators`` holds generic warehouse operators (latest-arrival dedupe,
  Type 2 history, incremental upsert, point-in-time and band joins,
  proration, data checks) that know nothing about insurance;
* ``sources`` reads feeds with declared schemas and writes tables, table
  versions and CSV extracts;
* ``plans`` composes the operators into the insurance models;
* ``streaming`` keeps the same models up to date from streams of arrivals.

``perilstack.catalog`` exposes each named job as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
