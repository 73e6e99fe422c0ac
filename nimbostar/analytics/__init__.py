"""Reports, approximate aggregations and ML models over the star schema and the feed."""
