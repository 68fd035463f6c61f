"""Jobs for the people datasets."""
