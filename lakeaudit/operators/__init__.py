"""Table-level operators: profiles, inventory, catalog, sensitivity and audits."""
