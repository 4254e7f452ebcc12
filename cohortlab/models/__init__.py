"""Statistical models. All data scans run in Spark, and only fixed-size aggregates are collected to the driver."""
