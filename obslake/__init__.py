"""obslake: a Spark-native weather and official-statistics lakehouse.

Raw responses of a weather service (JSON documents holding time series as
parallel arrays) and of an SDMX statistics service (generic-data XML) are
landed in a bronze layer, unnested under explicit schemas into a silver star
schema and a long observation table, and aggregated into gold tables.

Every table is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst plans each job and the work scales with the cluster.
"""

__version__ = "0.1.0"
