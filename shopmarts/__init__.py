"""shopmarts: a Spark-native data-quality and commerce-reporting engine.

Raw marketplace exports (orders, items, payments, reviews, customers, products,
sellers, category translations) are staged, scored against declarative quality
rules, cleaned or quarantined, turned into KPI datasets that never double count
across joins, and reconciled before report datasets are published.

Every step is a lazy ``DataFrame -> DataFrame`` operator built from Spark's own
functions; only sinks and gates run jobs.
"""

__version__ = "0.1.0"
