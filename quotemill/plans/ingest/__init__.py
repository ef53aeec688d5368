"""Bar ingestion and export: parsing, landing, cleaning and filtering."""
