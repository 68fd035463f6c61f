"""Data preparation and delay prediction jobs for the typed departure export."""
