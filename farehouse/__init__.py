"""Load, validate and analyse taxi trip deliveries on Apache Spark.

Raw deliveries (Bronze) are validated and split into a quarantine table and a deduplicated trip
table (Silver), which feeds the business marts (Gold). See the README for an architecture overview.
"""

__version__ = "0.2.0"
