"""Writers for the landing folder, CSV and JSON exports, catalog tables and upsert tables."""
