"""Jobs for two-dimensional point data."""
