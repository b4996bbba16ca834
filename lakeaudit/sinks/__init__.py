"""Writers: CSV and text reports, and stored tables that are updated in place."""
