"""End-to-end jobs: catalogs, reports, exports, quality checks and stock analytics."""
