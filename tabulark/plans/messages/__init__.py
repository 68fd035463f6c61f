"""Jobs for email and SMS word statistics and spam classification."""
