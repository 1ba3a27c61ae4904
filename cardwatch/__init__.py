"""cardwatch: a Spark-native card-fraud warehouse.

It conforms dated transaction, terminal and passport-blacklist feeds, keeps
type-1 and type-2 dimensions, loads facts idempotently and builds a daily
report of suspicious card transactions. Every step is a DataFrame function
that Catalyst plans and the cluster executes.
"""

__version__ = "0.1.0"
