"""Flight delay analytics on Apache Spark: data quality, delay reports, classification and clustering."""
