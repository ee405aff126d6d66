"""Jobs of ``(spark, source)``: read the stored tables, run operators, write results."""
