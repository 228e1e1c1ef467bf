"""Input and output formats: tables, CSV files, scoring requests and registered models."""
