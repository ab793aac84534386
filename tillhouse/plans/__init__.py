"""DataFrame transformations that define the silver tables, data marts, star schema and data quality reports."""
