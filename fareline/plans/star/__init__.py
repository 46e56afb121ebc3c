"""Star schema: staged trips, the trip fact table, its dimension tables and the monthly revenue mart."""
