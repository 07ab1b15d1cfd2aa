"""Reading raw tables and CSV deliveries, and writing exports."""
