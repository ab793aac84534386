"""Data sources and storage: feeds, file formats, the landing zone and tables."""
