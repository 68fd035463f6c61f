"""Jobs for flight records and the airport and plane reference tables."""
