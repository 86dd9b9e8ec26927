"""Weather-based retail demand modeling, from raw sales and station reports to validated models."""
