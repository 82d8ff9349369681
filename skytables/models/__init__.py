"""Statistical models fitted to whole catalogs. Spark aggregates the rows; only fixed-size summaries are collected."""
