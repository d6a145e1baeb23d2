"""starlayer: a Spark-native sales warehouse.

Raw CRM and ERP extracts land in a bronze layer, are cleaned into silver,
published as a gold star schema (customers, products, sales) and queried for
measures, rankings, trends, segments and data-quality checks.  Every step is a
DataFrame transformation, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
