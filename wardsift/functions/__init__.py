"""Native Spark SQL column expressions for codes, dates, ages and patient keys."""
