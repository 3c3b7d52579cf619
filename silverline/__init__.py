"""silverline: layered order and product analytics on Spark.

Raw order and product files land, are stamped with lineage (bronze), are
validated, deduplicated and enriched (silver), and are aggregated into daily
sales marts and a star schema with a type-2 product dimension (gold).  Every
run is audited and scored.  All work is expressed as DataFrame -> DataFrame
operators so that Catalyst plans it and Spark runs it on any cluster size.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
