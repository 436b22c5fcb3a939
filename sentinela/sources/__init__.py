"""Input tables (Parquet folders or catalog databases), the yearly extract
schema rules, and table sinks."""
