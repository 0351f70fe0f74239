"""Models trained on store tables: demand, late deliveries, failed inspections and delivery zones."""
