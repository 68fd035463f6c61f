"""Read files into DataFrames and store results as tables and views."""
