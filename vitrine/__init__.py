"""vitrine: marketplace analytics on Apache Spark.

Reads the raw marketplace exports (orders, payments, reviews, order lines,
shoppers, products, sellers and category names), repairs and enriches them,
and builds business reports, data-quality checks, incremental loads,
streaming jobs and models, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
