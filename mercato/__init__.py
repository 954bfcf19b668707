"""mercato: a Spark-native e-commerce sales warehouse.

Builds deduplicated dimensions, sales and payment facts and quarantine tables
from six raw marketplace sources, checks their keys and types, publishes them
to catalog tables or a JDBC database, and answers sales questions over them
without double counting.
"""

__version__ = "0.1.0"
