"""Jobs for city council voting records."""
