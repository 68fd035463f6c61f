"""Jobs for real estate listings."""
