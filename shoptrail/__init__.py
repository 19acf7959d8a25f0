"""PySpark clickstream analytics for a mobile shop.

Queue deliveries are ingested raw (bronze), flattened into events and items (silver), and modelled
as sessionized facts with product and user dimensions (gold). Reports, data quality checks and ML models
read those tables.
"""

__version__ = "0.1.0"
