"""Storage for scratch tables, versioned job outputs and keyed tables that support upserts."""
