"""Generic DataFrame operators, independent of the sales and telemetry domains."""
