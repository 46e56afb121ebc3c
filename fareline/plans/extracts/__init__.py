"""Jobs for recurring extracts: landing, staging and reporting by interval, and upserting into keyed tables."""
