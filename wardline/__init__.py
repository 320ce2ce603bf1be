"""Hospital readmission analytics on Spark: from raw CSV files to validated reporting tables."""
