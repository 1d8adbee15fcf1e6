"""I/O for table directories, the warehouse, scrape files, CSV exports, JDBC and scratch storage."""
